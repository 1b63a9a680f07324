"""Parcels as partners last delivered them.

Partners send JSON Lines files every month.  Each month is one load into one
bronze table, whose columns widen when a load needs it.  A record that is sent
again is stored once, but every file that brought it is noted, so a correction
holds until the original is sent once more.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.bronze_columns import RECORD_HASH
from strata.operators import dedupe, storage
from strata.operators.sinks import append_with_new_columns, as_schema, qualified
from strata.plans import bronze
from strata.plans.refresh import LANDED, RELPATH, latest_arrivals
from strata.sources import files

BRONZE, ARRIVALS = "parcels", "parcel_arrivals"

#: The columns that the current state needs; deliveries may lack some and bring others.
DELIVERY = T.StructType().add("ParcelId", "long").add("Weight", "double").add("Ref", "string").add(
    "route", T.StructType().add("hub", "string").add("lane", "long")).add("Carrier", "string")


def monthly_files(manifest: DataFrame) -> dict[str, list[str]]:
    """The JSON files by the calendar month (UTC) they landed in, oldest month first."""
    landed = F.timestamp_millis("modified_ms")
    month = F.date_format(F.to_utc_timestamp(landed, F.current_timezone()), "yyyyMM")
    months = defaultdict(list)
    for row in manifest.filter("ext = 'json'").select(month.alias("month"), "path").orderBy("month", "path").collect():
        months[row["month"]].append(row["path"])
    return dict(months)


def load_deliveries(spark: SparkSession, paths: list[str], database: str, location: str) -> None:
    """Append the records of some files that the bronze table does not have yet; loading files again changes nothing."""
    plan = bronze.TablePlan(BRONZE, BRONZE, "json", len(paths), 0, None, paths, bronze.TableOptions(dedupe=False))
    records, _ = bronze.bronze_records(spark, plan)
    if records is None:
        return
    name = qualified(database, BRONZE)
    stored = spark.table(name) if spark.catalog.tableExists(name) else None
    storage.record_arrivals(records, qualified(database, ARRIVALS), f"{location}/{ARRIVALS}")
    append_with_new_columns(storage.new_rows_only(records, stored), name, f"{location}/{BRONZE}")


def current_parcels(records: DataFrame, arrivals: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each parcel as the latest file that holds it has it."""
    dated = records.join(latest_arrivals(arrivals, manifest), RECORD_HASH)
    held = as_schema(dated, T.StructType([*DELIVERY.fields, dated.schema[LANDED], dated.schema[RELPATH]]))
    latest = dedupe.latest_per_key(held.filter("ParcelId IS NOT NULL"), ["ParcelId"], order=(LANDED, RELPATH, "Weight"))
    return latest.select("ParcelId", F.col("Weight").alias("weight"), F.col("Ref").alias("ref"),
                         F.col("route.hub").alias("hub"), F.col("route.lane").alias("lane"), F.col("Carrier").alias("carrier"))


def refresh_parcels(spark: SparkSession, root: str, database: str, location: str, folder: str = "parcels") -> DataFrame:
    """Load all deliveries below ``root/folder`` month by month, then return the current parcels."""
    manifest = files.list_files(spark, f"{root.rstrip('/')}/{folder}")
    for paths in monthly_files(manifest).values():
        load_deliveries(spark, paths, database, location)
    return current_parcels(spark.table(qualified(database, BRONZE)), spark.table(qualified(database, ARRIVALS)), manifest)
