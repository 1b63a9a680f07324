"""Where a job keeps its tables and stream state.

Everything a job writes (bronze, silver and gold tables, stream checkpoints,
stored schemas, landing copies) goes below one shared folder that every
executor can reach: the session's ``spark.checkpoint.dir``.  A local session
without that setting gets a fresh temporary folder instead.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_fallback_root: str | None = None


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Only when the session has no such setting (a local test session) a
    temporary folder is created and registered as the checkpoint folder.
    """
    global _fallback_root
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        if _fallback_root is None:
            _fallback_root = tempfile.mkdtemp(prefix="strata-")
            spark.sparkContext.setCheckpointDir(_fallback_root + "/rdd")
        root = _fallback_root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    safe = re.sub(r"[^a-z0-9_]+", "_", label.lower()).strip("_") or "run"
    return f"{work_root(spark)}/strata/{safe}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str, location: str) -> str:
    """Create a uniquely named database whose tables live below ``location``."""
    safe = re.sub(r"[^a-z0-9_]+", "_", label.lower()).strip("_") or "db"
    name = f"{safe}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def local_frame(spark: SparkSession, rows, schema) -> DataFrame:
    """A small driver-side result (one row per table, a listing) as a DataFrame.

    The rows travel to the JVM as one Arrow batch, so reading the result
    needs no Python worker.
    """
    import pandas as pd
    from pyspark.sql import types as T

    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    pdf = pd.DataFrame([tuple(r) for r in rows], columns=schema.fieldNames(), dtype=object)
    key = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        return spark.createDataFrame(pdf, schema)
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a table of the run's own: later steps read it instead of computing it again."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
