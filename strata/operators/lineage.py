"""Bronze lineage: load time, source file, format, record hash and ingest date.

The loader appends these columns, in this order, after the payload:
``_rescued_data`` (CSV only), ``_ingest_ts``, ``_ingest_file_path``,
``_ingest_file_name``, ``_source_format``, ``_input_record_hash`` and
``p_ingest_date``.  The hash covers the payload and the rescued text only, so
the same record loaded at another time or from another file hashes alike.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.bronze_columns import (
    FILE_NAME,
    FILE_PATH,
    INGEST_DATE,
    INGEST_TS,
    RECORD_HASH,
    RESCUED,
    SOURCE_FORMAT,
)
from strata.functions.columns import col
from strata.functions.dates import utc_date
from strata.functions.hashing import record_hash
from strata.functions.names import file_name


def load_time(ts: datetime.datetime | None) -> Column:
    """The run's load time: a fixed instant when given, else the query's current timestamp."""
    if ts is None:
        return F.current_timestamp()
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=datetime.timezone.utc)
    return F.lit(ts.astimezone(datetime.timezone.utc).isoformat()).cast("timestamp")


def add_lineage(
    records: DataFrame,
    payload: Sequence[str],
    source_format: str,
    file_col: str,
    load_ts: datetime.datetime | None = None,
    rescued_col: str | None = None,
) -> DataFrame:
    """Payload columns followed by the bronze lineage columns (one projection)."""
    cols = [col(c) for c in payload]
    hashed = list(payload)
    if rescued_col is not None:
        cols.append(col(rescued_col).cast("string").alias(RESCUED))
        hashed.append(RESCUED)
    ts = load_time(load_ts)
    staged = records.select(
        *cols,
        ts.alias(INGEST_TS),
        col(file_col).alias(FILE_PATH),
        file_name(col(file_col)).alias(FILE_NAME),
        F.lit(source_format).alias(SOURCE_FORMAT),
    )
    return staged.select(
        *[col(c) for c in staged.columns],
        record_hash(staged.schema, hashed).alias(RECORD_HASH),
        utc_date(F.col(INGEST_TS)).alias(INGEST_DATE),
    )
