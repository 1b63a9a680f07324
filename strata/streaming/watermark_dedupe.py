"""Streaming de-duplication on the payload hash within a bounded event-time delay.

``dropDuplicatesWithinWatermark`` keeps the first row of each hash and
forgets the hash once the watermark (latest ``_ingest_ts`` seen minus the
delay) passes it, so the state store holds only the hashes of the last
``delay`` of loads: a copy that arrives later than that is kept again.
Rows older than the watermark are dropped unseen, so the delay must be longer
than loads arrive late.  This suits re-sends that happen soon after the original load; exact,
unbounded de-duplication is the hash anti-join of the file streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.bronze_columns import INGEST_TS, RECORD_HASH, RESCUED, payload_columns
from strata.functions.hashing import record_hash
from strata.operators.sinks import qualified
from strata.session import new_database, new_run_dir, local_frame
from strata.sources import tables as T


def dedupe_within(stream: DataFrame, delay: str, event_time: str = INGEST_TS) -> DataFrame:
    """Drop rows whose payload hash was seen within ``delay`` of event time (bounded state)."""
    payload = payload_columns(stream) + ([RESCUED] if RESCUED in stream.columns else [])
    hashed = stream.withColumn(RECORD_HASH, record_hash(stream.schema, payload))
    return hashed.withWatermark(event_time, delay).dropDuplicatesWithinWatermark([RECORD_HASH])


def stream_dedupe_within_watermark(spark: SparkSession, source_dir: str, delay: str = "7 days",
                                   files_per_batch: int | None = None) -> DataFrame:
    """Stream the bronze web-shop fact through the bounded de-duplication into a table.

    Returns one row: rows read, rows kept, and the delay used.
    """
    path = T.table_path(source_dir, T.FACT_INTERNET)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # As a pattern the path may be one file or a folder of part files.
    source = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    run = new_run_dir(spark, "watermark")
    db = new_database(spark, "bronze", run)
    name = qualified(db, "fact_internet_sales_dedup")
    query = (
        dedupe_within(source, delay)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/_checkpoints/dedup")
        .option("path", f"{run}/fact_internet_sales_dedup")
        .trigger(availableNow=True)
        .toTable(name)
    )
    query.awaitTermination()
    kept = spark.table(name).count()
    read = spark.read.parquet(path).count()
    return local_frame(spark, [(read, kept, delay)], "rows_read bigint, rows_kept bigint, delay string")
