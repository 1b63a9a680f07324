"""Refresh the published monthly gold table after new loads.

Only the partitions that new sales lines fall into are computed again and
replaced; all others keep their files.  Distinct orders cannot be added up,
so a touched partition is rolled up from all of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.bronze_columns import INGEST_DATE
from strata.operators import sales
from strata.operators.sinks import qualified
from strata.operators.sizing import broadcast_if_small
from strata.plans import gold
from strata.session import new_database, new_run_dir
from strata.sources import tables as T

PARTITION = ["channel", "yyyymm"]
FIRST_LOADS_BEFORE = "2025-07-01"


def in_partitions(df: DataFrame, partitions: DataFrame) -> DataFrame:
    """Rows of ``df`` in the given partitions; a NULL month is a partition like any other."""
    wanted = partitions.select(*[F.col(c).alias(f"_{c}") for c in PARTITION])
    same = [df[c].eqNullSafe(wanted[f"_{c}"]) for c in PARTITION]
    return df.join(broadcast_if_small(wanted), same, "left_semi")


def _totals(published: DataFrame, when: str) -> DataFrame:
    return published.groupBy(*PARTITION).agg(F.sum("revenue").cast("decimal(38,2)").alias(f"revenue_{when}"),
                                             F.sum("units").alias(f"units_{when}"))


def refresh_gold(spark: SparkSession, name: str, location: str, lines: DataFrame, new_lines: DataFrame,
                 work_dir: str) -> DataFrame:
    """Bring gold table ``name`` at ``location`` up to date; returns how each touched partition changed.

    ``lines`` is the sales base of all loads, ``new_lines`` that of the new
    ones.  Without new lines nothing is written.
    """
    new_lines.select(*PARTITION).distinct().write.parquet(f"{work_dir}/touched")
    touched = spark.read.parquet(f"{work_dir}/touched")
    # The old figures are kept first, as their files are about to be replaced.
    _totals(in_partitions(spark.table(name), touched), "before").write.parquet(f"{work_dir}/before")
    before = spark.read.parquet(f"{work_dir}/before")
    columns = spark.table(name).columns
    rollup = sales.monthly_rollup(in_partitions(lines, touched)).select(*columns)
    (rollup.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION).parquet(location))
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    after = _totals(in_partitions(spark.table(name), touched), "after")
    same = [after[c].eqNullSafe(before[c]) for c in PARTITION]
    return after.join(before, same, "left").select(
        after["channel"], after["yyyymm"], "revenue_before", "revenue_after", "units_before", "units_after")


def gold_incremental_refresh(spark: SparkSession, source_dir: str, first_loads_before: str = FIRST_LOADS_BEFORE) -> DataFrame:
    """Publish gold from the loads before a date, refresh it with all later ones, and report the changes."""
    run = new_run_dir(spark, "gold_refresh")
    database = new_database(spark, "gold", run)
    facts = [T.read_table(spark, source_dir, t) for t in (T.FACT_INTERNET, T.FACT_RESELLER)]
    dimensions = [T.read_table(spark, source_dir, t) for t in (T.DIM_DATE, T.DIM_PRODUCT, T.DIM_SUBCATEGORY, T.DIM_CATEGORY)]
    early = F.coalesce(F.col(INGEST_DATE) < F.lit(first_loads_before).cast("date"), F.lit(False))
    gold.publish_gold(spark, sales.sales_base(*[f.filter(early) for f in facts], *dimensions), database, run)
    return refresh_gold(spark, qualified(database, gold.GOLD_TABLE), f"{run}/{gold.GOLD_TABLE}",
                        sales.sales_base(*facts, *dimensions), sales.sales_base(*[f.filter(~early) for f in facts], *dimensions),
                        f"{run}/refresh")


# Reference SQL (DuckDB dialect): the two states of the table, rolled up from the lines.
GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH dated AS (
  SELECT b.*, p_ingest_date < DATE '{FIRST_LOADS_BEFORE}' AS early
  FROM ({gold.SALES_BASE_SQL.replace("SalesAmount, OrderQuantity", "p_ingest_date, SalesAmount, OrderQuantity")}) b
)
SELECT channel, yyyymm, SUM(SalesAmount) FILTER (WHERE early), SUM(SalesAmount),
       SUM(OrderQuantity) FILTER (WHERE early), SUM(OrderQuantity)
FROM dated GROUP BY ALL HAVING NOT bool_and(early)
"""
