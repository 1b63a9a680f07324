"""Products that web customers buy in the same order, and how much more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.sizing import broadcast_if_small
from strata.sources import tables as T


def pairs_in_orders(lines: DataFrame) -> DataFrame:
    """Every pair of products that an order contains, with its orders and lift.

    An order holds a product once, however many lines repeat it.  A lift of 1
    is what independent purchases would give.
    """
    baskets = (lines.select("SalesOrderNumber", "ProductKey")
               .filter(F.col("SalesOrderNumber").isNotNull() & F.col("ProductKey").isNotNull()).distinct())
    orders = baskets.agg(F.count_distinct("SalesOrderNumber")).first()[0]
    first = baskets.withColumnRenamed("ProductKey", "product_a")
    second = baskets.withColumnRenamed("ProductKey", "product_b")
    together = (first.join(second, "SalesOrderNumber").filter("product_a < product_b")
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = broadcast_if_small(baskets.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("orders")))
    for side in ("a", "b"):
        together = together.join(sold.select(F.col("ProductKey").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                           (F.col("orders_together").cast("double") * F.lit(orders) / expected).alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pairs of products that web orders contain."""
    return pairs_in_orders(T.read_table(spark, source_dir, T.FACT_INTERNET))


# Reference SQL (DuckDB dialect).
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT SalesOrderNumber AS o, list_sort(list(DISTINCT ProductKey)) AS products FROM fact_internet_sales
  WHERE SalesOrderNumber IS NOT NULL AND ProductKey IS NOT NULL GROUP BY ALL
), each AS (SELECT o, unnest(products) AS p FROM held),
sold AS (SELECT p, COUNT(*) AS orders FROM each GROUP BY p)
SELECT a.p, b.p, COUNT(*), ANY_VALUE(sa.orders), ANY_VALUE(sb.orders),
       COUNT(*)::DOUBLE * (SELECT COUNT(*) FROM held) / (ANY_VALUE(sa.orders)::DOUBLE * ANY_VALUE(sb.orders))
FROM each a JOIN each b ON a.o = b.o AND a.p < b.p JOIN sold sa ON sa.p = a.p JOIN sold sb ON sb.p = b.p
GROUP BY a.p, b.p
"""
