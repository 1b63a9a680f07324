"""Names of the columns the bronze loader adds to every record.

Everything else in a bronze table is payload: the business columns that came
from the landed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

RESCUED = "_rescued_data"
INGEST_TS = "_ingest_ts"
FILE_PATH = "_ingest_file_path"
FILE_NAME = "_ingest_file_name"
SOURCE_FORMAT = "_source_format"
RECORD_HASH = "_input_record_hash"
INGEST_DATE = "p_ingest_date"
SILVER_STAMP = "_silver_loaded_at"

# The seven columns bronze adds, in the order they are appended.
BRONZE_COLUMNS = (RESCUED, INGEST_TS, FILE_PATH, FILE_NAME, SOURCE_FORMAT, RECORD_HASH, INGEST_DATE)

# Prefixes that also mark loader columns.
BRONZE_PREFIXES = ("_bronze", "_ingest")


def is_bronze_column(name: str) -> bool:
    return name in BRONZE_COLUMNS or name.startswith(BRONZE_PREFIXES)


def payload_columns(df: DataFrame) -> list[str]:
    """Business columns of a bronze DataFrame, in table order."""
    return [c for c in df.columns if not is_bronze_column(c) and c != SILVER_STAMP]
