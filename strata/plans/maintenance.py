"""Bronze table maintenance jobs: partitioned writes, compaction, appends, upserts, checks."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.bronze_columns import FILE_PATH, INGEST_DATE, INGEST_TS, payload_columns
from strata.functions.columns import col
from strata.operators import dedupe, storage
from strata.operators.sinks import as_schema, qualified, write_table
from strata.session import new_database, new_run_dir, local_frame, stored
from strata.sources import tables as src


def partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write fact_internet_sales partitioned by ingest date and count rows per partition read back."""
    run = new_run_dir(spark, "partitioned")
    db = new_database(spark, "bronze", run)
    name = qualified(db, src.FACT_INTERNET)
    write_table(src.read_table(spark, source_dir, src.FACT_INTERNET), name, f"{run}/{src.FACT_INTERNET}",
                partition_by=[INGEST_DATE])
    return spark.table(name).groupBy(INGEST_DATE).agg(F.count(F.lit(1)).alias("rows"))


def compact_and_cluster(spark: SparkSession, source_dir: str, max_files: int = 4) -> DataFrame:
    """Rewrite fact_internet_sales into few files per ingest date, clustered on product and order date."""
    run = new_run_dir(spark, "compact")
    db = new_database(spark, "bronze", run)
    source = src.read_table(spark, source_dir, src.FACT_INTERNET)
    location = f"{run}/{src.FACT_INTERNET}_compacted"
    storage.clustered_rewrite(source, location, INGEST_DATE, ["ProductKey", "OrderDateKey"], max_files)
    name = qualified(db, f"{src.FACT_INTERNET}_compacted")
    spark.catalog.createTable(name, path=location, source="parquet")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    files = (
        spark.read.parquet(location)
        .select(INGEST_DATE, F.col("_metadata.file_path").alias("f"))
        .groupBy(INGEST_DATE)
        .agg(F.count_distinct("f").alias("files"))
        .agg(F.max("files").cast("int").alias("max_files_per_partition"))
    )
    return compared_rows(source, spark.table(name)).crossJoin(files)


def compared_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """``rows_in``, ``rows_out`` and whether both hold the same rows equally often, by two hashes of every row in one pass."""
    columns = [col(c) for c in before.columns]
    sides = [df.select(F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b"), F.lit(i).cast("long").alias("old"), F.lit(1 - i).cast("long").alias("new"))
             for i, df in ((1, before), (0, as_schema(after, before.schema)))]
    held = sides[0].union(sides[1]).groupBy("a", "b").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return held.agg(F.coalesce(F.sum("old"), F.lit(0)).alias("rows_in"), F.coalesce(F.sum("new"), F.lit(0)).alias("rows_out"),
                    F.coalesce(F.bool_and(F.col("old") == F.col("new")), F.lit(True)).alias("same_rows"))


def idempotent_append(spark: SparkSession, source_dir: str, first_cutoff: str = "2024-01-01") -> DataFrame:
    """Three appends (early rows, all rows, all rows again) that add each payload once."""
    df = src.read_table(spark, source_dir, src.FACT_INTERNET)
    # Every batch is read several times; its hashes, which cost more than reading it, are computed once.
    hashed = stored(dedupe.with_record_hash(df, payload_columns(df)), "hashed")
    run = new_run_dir(spark, "append")
    db = new_database(spark, "bronze", run)
    name = qualified(db, src.FACT_INTERNET)
    batches = [hashed.filter(F.col(INGEST_DATE) < F.lit(first_cutoff).cast("date")), hashed, hashed]
    rows = []
    for i, batch in enumerate(batches, start=1):
        added = storage.idempotent_append(batch, name, f"{run}/{src.FACT_INTERNET}")
        total = spark.table(name).count()
        rows.append((i, added, total))
    return local_frame(spark, rows, "batch int, rows_added bigint, table_rows bigint")


def silver_incremental_upsert(spark: SparkSession, source_dir: str, merge_rounds: int = 4) -> DataFrame:
    """Maintain the current customer table by merging bronze rows in ingest-date order.

    The daily batches are merged in ``merge_rounds`` contiguous groups of ingest
    dates, oldest first, and the last group is merged a second time to show
    that a replay changes nothing; because the merge keeps the greatest
    (load time, path) per key, merging a group of days equals merging its
    days one after another.  Each merge rewrites only the buckets of its keys.
    """
    cols = ["CustomerKey", "EmailAddress", "GeographyKey", INGEST_TS, FILE_PATH, INGEST_DATE]
    df = src.read_table(spark, source_dir, src.DIM_CUSTOMER).filter(F.col("CustomerKey").isNotNull()).select(*cols)
    dates = [r[0] for r in df.select(INGEST_DATE).distinct().orderBy(INGEST_DATE).collect()]
    table = storage.KeyedTable(spark, f"{new_run_dir(spark, 'upsert')}/customer_current", ["CustomerKey"])
    groups = _contiguous_groups(dates, merge_rounds)
    for lo, hi in groups + groups[-1:]:
        table.merge(df.filter(F.col(INGEST_DATE).between(lo, hi)).drop(INGEST_DATE))
    current = table.read()
    return (df if current is None else current).select("CustomerKey", "EmailAddress", "GeographyKey", INGEST_TS)


def _contiguous_groups(dates: Sequence[datetime.date], n: int) -> list[tuple]:
    if not dates:
        return []
    n = max(1, min(n, len(dates)))
    size = -(-len(dates) // n)
    return [(dates[i], dates[min(i + size, len(dates)) - 1]) for i in range(0, len(dates), size)]


LOAD_VERIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("table_exists", T.BooleanType()),
        T.StructField("has_partition_column", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("sample_ok", T.BooleanType()),
    ]
)


def verify_tables(spark: SparkSession, database: str, names: Sequence[str],
                  partition_col: str = INGEST_DATE, sample_rows: int = 3) -> DataFrame:
    """Per listed name: exists, has the partition column, row count, and whether a sample reads back."""
    present = {t.name.lower(): t.name for t in spark.catalog.listTables(database)}
    rows = []
    for raw in names:
        low = raw.lower()
        if low not in present:
            rows.append((low, False, False, None, False))
            continue
        full = qualified(database, present[low])
        parts = {c.name for c in spark.catalog.listColumns(present[low], database) if c.isPartition}
        count = spark.table(full).count()
        try:
            sample = spark.table(full).limit(sample_rows).collect()
            ok = len(sample) == min(sample_rows, count)
        except Exception:
            ok = False
        rows.append((low, True, partition_col in parts, count, ok))
    return local_frame(spark, rows, LOAD_VERIFICATION_SCHEMA)


def load_verification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the eight bronze tables partitioned by ingest date, then verify them and one missing name."""
    run = new_run_dir(spark, "verify")
    db = new_database(spark, "bronze", run)
    for name in src.BRONZE_TABLES:
        write_table(src.read_table(spark, source_dir, name), qualified(db, name), f"{run}/{name}",
                    partition_by=[INGEST_DATE])
    return verify_tables(spark, db, list(src.BRONZE_TABLES) + ["missing_table"])


# Reference SQL (DuckDB dialect) for the maintenance jobs' results.
PARTITIONED_WRITE_SQL = "SELECT p_ingest_date, COUNT(*) AS rows FROM fact_internet_sales GROUP BY p_ingest_date"

SILVER_INCREMENTAL_UPSERT_SQL = """
SELECT CustomerKey, EmailAddress, GeographyKey, _ingest_ts
FROM dim_customer WHERE CustomerKey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CustomerKey ORDER BY _ingest_ts DESC, _ingest_file_path DESC,
                                                         EmailAddress DESC NULLS LAST, GeographyKey DESC NULLS LAST) = 1
"""

LOAD_VERIFICATION_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, TRUE AS table_exists, TRUE AS has_partition_column, COUNT(*) AS row_count, "
        f"TRUE AS sample_ok FROM {t}"
        for t in src.BRONZE_TABLES
    ]
    + ["SELECT 'missing_table', FALSE, FALSE, NULL, FALSE"]
)
