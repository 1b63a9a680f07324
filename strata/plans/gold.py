"""Gold: monthly sales rollup and customer views over the sales snowflake.

Each public function takes a Spark session and a data folder holding the
snowflake's Parquet tables and returns a DataFrame.  ``gold_sales_monthly``
also publishes the rollup as a table partitioned by ``(channel, yyyymm)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import sales
from strata.operators.sinks import qualified, write_table
from strata.session import new_database, new_run_dir
from strata.sources import tables as T

GOLD_TABLE = "gold_sales_monthly"
SALES_BASE_TABLE = "sales_base"
GOLD_PROPERTIES = {
    "grain": "yyyymm, channel, product_category, product_subcategory",
    "partitioned_by": "channel, yyyymm",
}


def snowflake_sales_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales base built from the six snowflake tables of ``source_dir``."""
    def r(name: str) -> DataFrame:
        return T.read_table(spark, source_dir, name)

    return sales.sales_base(
        r(T.FACT_INTERNET),
        r(T.FACT_RESELLER),
        r(T.DIM_DATE),
        r(T.DIM_PRODUCT),
        r(T.DIM_SUBCATEGORY),
        r(T.DIM_CATEGORY),
    )


def sales_base_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both channels' order lines with month and product labels, repeats kept."""
    return snowflake_sales_base(spark, source_dir)


def monthly_revenue_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_revenue_units(snowflake_sales_base(spark, source_dir))


def monthly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_orders(snowflake_sales_base(spark, source_dir))


def monthly_gross_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_gross_margin(snowflake_sales_base(spark, source_dir))


def monthly_avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_avg_order_value(snowflake_sales_base(spark, source_dir))


def pick_sales_base(spark: SparkSession, database: str | None, build) -> DataFrame:
    """A prebuilt ``sales_base`` table of ``database`` when one exists (any case), else ``build()``."""
    if database:
        for t in spark.catalog.listTables(database):
            if t.name.lower() == SALES_BASE_TABLE:
                return spark.table(qualified(database, t.name)).select(*sales.SALES_BASE_COLUMNS)
    return build()


def publish_gold(spark: SparkSession, base: DataFrame, database: str, location: str) -> DataFrame:
    """Write the monthly rollup, replacing earlier content, then verify and re-read it.

    Partitioned by ``(channel, yyyymm)`` so month and channel filters prune
    whole folders; comment and properties are set after each replace.
    """
    name = qualified(database, GOLD_TABLE)
    rollup = sales.monthly_rollup(base)
    write_table(
        rollup,
        name,
        f"{location}/{GOLD_TABLE}",
        mode="overwrite",
        partition_by=["channel", "yyyymm"],
        comment=sales.GOLD_COMMENT,
        properties=GOLD_PROPERTIES,
    )
    verify_non_empty(spark, name)
    return spark.table(name).select(*sales.GRAIN, "revenue", "units", "orders", "gross_margin", "avg_order_value")


def verify_non_empty(spark: SparkSession, name: str) -> int:
    """Fail unless table ``name`` exists and has at least one row."""
    if not spark.catalog.tableExists(name):
        raise RuntimeError(f"table {name} not found after writing")
    if spark.table(name).limit(1).count() == 0:
        raise RuntimeError(f"table {name} has no rows")
    return 1


def gold_sales_monthly(spark: SparkSession, source_dir: str, silver_database: str | None = None) -> DataFrame:
    """Build, publish and return the monthly gold rollup of both sales channels.

    A ``sales_base`` table in ``silver_database`` is used as the sales base
    when it exists; otherwise the base is built from the snowflake tables.
    """
    run = new_run_dir(spark, "gold")
    database = new_database(spark, "gold", run)
    base = pick_sales_base(spark, silver_database, lambda: snowflake_sales_base(spark, source_dir))
    return publish_gold(spark, base, database, run)


def gold_monthly_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten gold rows of the latest months with the highest revenue."""
    gold = sales.monthly_rollup(snowflake_sales_base(spark, source_dir))
    return sales.top_rows(gold, 10)


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web-shop sales per customer, sorted by CustomerKey."""
    return sales.customer_summary(T.read_table(spark, source_dir, T.FACT_INTERNET))



# Reference SQL (DuckDB dialect) stating what the gold queries return, over
# views named after the source tables.  Tests compare the Spark jobs with it.
SALES_BASE_SQL = """
WITH months AS (
  SELECT DateKey AS OrderDateKey, printf('%d%02d', CalendarYear, MonthNumberOfYear) AS yyyymm FROM dim_date
), labels AS (
  SELECT ProductKey, EnglishProductCategoryName AS product_category, EnglishProductSubcategoryName AS product_subcategory
  FROM dim_product
  LEFT JOIN dim_product_subcategory USING (ProductSubcategoryKey)
  LEFT JOIN dim_product_category USING (ProductCategoryKey)
), sold AS (
  SELECT *, 'Internet' AS channel FROM fact_internet_sales
  UNION ALL BY NAME
  SELECT *, 'Reseller' AS channel FROM fact_reseller_sales
)
SELECT yyyymm, channel, product_category, product_subcategory,
       SalesAmount, OrderQuantity, SalesOrderNumber, TotalProductCost
FROM sold LEFT JOIN months USING (OrderDateKey) LEFT JOIN labels USING (ProductKey)
"""

GOLD_SALES_MONTHLY_SQL = f"""
SELECT yyyymm, channel, product_category, product_subcategory,
       SUM(SalesAmount) AS revenue,
       SUM(OrderQuantity) AS units,
       COUNT(DISTINCT SalesOrderNumber) AS orders,
       SUM(SalesAmount - TotalProductCost) AS gross_margin,
       CASE WHEN COUNT(DISTINCT SalesOrderNumber) = 0 THEN NULL
            ELSE CAST(SUM(SalesAmount) AS DOUBLE) / COUNT(DISTINCT SalesOrderNumber) END AS avg_order_value
FROM ({SALES_BASE_SQL}) b
GROUP BY ALL
"""

MONTHLY_REVENUE_UNITS_SQL = f"""
SELECT yyyymm, channel, product_category, product_subcategory,
       SUM(SalesAmount) AS revenue, SUM(OrderQuantity) AS units
FROM ({SALES_BASE_SQL}) b GROUP BY ALL
"""

MONTHLY_ORDERS_SQL = f"""
SELECT yyyymm, channel, product_category, product_subcategory,
       COUNT(DISTINCT SalesOrderNumber) AS orders
FROM ({SALES_BASE_SQL}) b GROUP BY ALL
"""

MONTHLY_GROSS_MARGIN_SQL = f"""
SELECT yyyymm, channel, product_category, product_subcategory,
       SUM(SalesAmount - TotalProductCost) AS gross_margin
FROM ({SALES_BASE_SQL}) b GROUP BY ALL
"""

MONTHLY_AVG_ORDER_VALUE_SQL = f"""
SELECT yyyymm, channel, product_category, product_subcategory,
       CASE WHEN COUNT(DISTINCT SalesOrderNumber) = 0 THEN NULL
            ELSE CAST(SUM(SalesAmount) AS DOUBLE) / COUNT(DISTINCT SalesOrderNumber) END AS avg_order_value
FROM ({SALES_BASE_SQL}) b GROUP BY ALL
"""

GOLD_MONTHLY_TOP10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY yyyymm DESC NULLS LAST, revenue DESC NULLS LAST,
            channel NULLS LAST, product_category NULLS LAST, product_subcategory NULLS LAST) AS INTEGER) AS position,
       yyyymm, channel, product_category, product_subcategory, revenue
FROM ({GOLD_SALES_MONTHLY_SQL}) g
ORDER BY position
LIMIT 10
"""
