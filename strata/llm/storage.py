"""Results that several later steps read, written once to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table of its own: later steps neither compute it again nor need its executors."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
