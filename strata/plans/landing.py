"""Landing-folder reports and reads: manifest, naming, CSV and JSON scans, rescue, drift.

Each function takes the landing root (and, for a group, its folder name) and
returns a DataFrame computed by Spark over the landed files.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.bronze_columns import INGEST_DATE, RESCUED, SOURCE_FORMAT, payload_columns
from strata.functions.columns import col
from strata.functions.names import clean_table_name, file_stem
from strata.operators import dedupe, lineage
from strata.operators.sinks import append_with_new_columns, qualified
from strata.plans.bronze import CSV_GLOB
from strata.sources import csv_lines, files, json_records
from strata.session import local_frame

# The schema the web-shop order files are read with when types are pinned.
ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("SalesOrderNumber", T.StringType()),
        T.StructField("SalesOrderLineNumber", T.IntegerType()),
        T.StructField("ProductKey", T.LongType()),
        T.StructField("CustomerKey", T.LongType()),
        T.StructField("OrderDateKey", T.IntegerType()),
        T.StructField("OrderQuantity", T.IntegerType()),
        T.StructField("UnitPrice", T.DecimalType(18, 4)),
        T.StructField("SalesAmount", T.DecimalType(18, 2)),
        T.StructField("TotalProductCost", T.DecimalType(18, 4)),
        T.StructField("CustomerPONumber", T.StringType()),
        T.StructField("PromoCode", T.StringType()),
    ]
)


def _folder(root: str, folder: str) -> str:
    return f"{root.rstrip('/')}/{folder}"


def relpath_of(root: str, file_col: str) -> F.Column:
    """Path below the landing root of a decoded ``_file`` path."""
    prefix = root.rstrip("/").removeprefix("file:")
    return F.regexp_extract(F.col(file_col), r"^(?:file:)?" + re.escape(prefix) + "/(.*)$", 1)


# ---- manifest -------------------------------------------------------------------------------

def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return files.list_files(spark, root).select("relpath", "name", "ext")


def manifest_filter(spark: SparkSession, root: str) -> DataFrame:
    return files.ingestible(files.list_files(spark, root)).select("relpath", "ext")


def manifest_table_names(spark: SparkSession, root: str) -> DataFrame:
    m = files.ingestible(files.list_files(spark, root))
    stem = file_stem(F.col("name"))
    return m.select("relpath", stem.alias("stem"), clean_table_name(stem).alias("table_name"))


def name_collisions(spark: SparkSession, root: str) -> DataFrame:
    named = files.resolve_collisions(files.with_table_names(files.ingestible(files.list_files(spark, root)), "folder"))
    return (
        named.filter(F.col("clean_name").isNotNull())
        .select("raw_name", "clean_name", F.col("table_name").alias("final_name"))
        .distinct()
    )


def group_by_folder(spark: SparkSession, root: str) -> DataFrame:
    return files.group_counts(files.with_table_names(files.ingestible(files.list_files(spark, root)), "folder"))


def group_by_filename(spark: SparkSession, root: str) -> DataFrame:
    return files.group_counts(files.with_table_names(files.ingestible(files.list_files(spark, root)), "filename"))


# ---- scans ----------------------------------------------------------------------------------

def read_folder_csv(spark: SparkSession, root: str, folder: str, opts: csv_lines.CsvOptions,
                    glob: str = CSV_GLOB) -> tuple[DataFrame, list[str]]:
    return csv_lines.read_csv_records(spark, [_folder(root, folder)], opts, recursive=True, glob=glob)


def column_profile(records: DataFrame, columns: Sequence[str], type_names: dict[str, str]) -> DataFrame:
    """Per column: its type name and how many records set it (one aggregate, then unpivoted)."""
    if not columns:
        return records.sparkSession.createDataFrame([], "column_name string, inferred_type string, non_null_values bigint")
    counts = records.agg(*[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{_sql_str(c)}', '{type_names[c]}', n{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, inferred_type, non_null_values)")


def loaded_columns(spark: SparkSession, database: str, tables: Sequence[str]) -> DataFrame:
    """Per table and payload column: its type, the table's rows, and how many values are set and how many differ."""
    profiles = []
    for table in tables:
        df = spark.table(qualified(database, table))
        columns = payload_columns(df)
        counts = [F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("spark_type"), F.count(F.lit(1)).alias("rows"),
                           F.count(col(c)).alias("non_null_values"), F.count_distinct(col(c)).alias("distinct_values")) for c in columns]
        profiles.append(df.agg(F.array(*counts).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.union, profiles)


def _sql_str(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def scan_csv_files(spark: SparkSession, root: str, folder: str = "Internet-Orders") -> DataFrame:
    """Inferred type and non-NULL count of every header column of a folder's CSV files."""
    recs, cols = read_folder_csv(spark, root, folder, csv_lines.CsvOptions())
    types = {f.name: f.dataType.simpleString() for f in recs.schema.fields if f.name in cols}
    return column_profile(recs, cols, types)


def scan_read_options(spark: SparkSession, root: str, folder: str = "Products", delimiter: str = "|") -> DataFrame:
    """Like ``scan_csv_files`` with a per-table delimiter override."""
    recs, cols = read_folder_csv(spark, root, folder, csv_lines.CsvOptions(delimiter=delimiter))
    types = {f.name: f.dataType.simpleString() for f in recs.schema.fields if f.name in cols}
    return column_profile(recs, cols, types)


def scan_without_inference(spark: SparkSession, root: str, folder: str = "Products", delimiter: str = "|") -> DataFrame:
    """Every column as text; counts values that keep a leading zero."""
    recs, cols = read_folder_csv(spark, root, folder, csv_lines.CsvOptions(delimiter=delimiter, infer=False))
    if not cols:
        return local_frame(spark, [], "column_name string, spark_type string, leading_zero_values bigint")
    lead = [F.count(F.when(col(c).startswith("0") & (F.length(col(c)) > 1), F.lit(1))).alias(f"n{i}")
            for i, c in enumerate(cols)]
    types = {f.name: f.dataType.simpleString() for f in recs.schema.fields}
    stack = ", ".join(f"'{_sql_str(c)}', '{types[c]}', n{i}" for i, c in enumerate(cols))
    return recs.agg(*lead).selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, spark_type, leading_zero_values)")


def scan_json_files(spark: SparkSession, root: str, folder: str = "reseller_orders") -> DataFrame:
    """Spark type and non-NULL count of every top-level field of a folder's JSON files."""
    paths = [r["path"] for r in files.list_files(spark, _folder(root, folder)).filter(F.col("ext") == "json").collect()]
    recs = json_records.read_json_records(spark, paths)
    fields = [f for f in recs.schema.fields if f.name not in (json_records.FILE, json_records.CORRUPT, json_records.MTIME)]
    counts = recs.agg(*[F.count(col(f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
    stack = ", ".join(f"'{_sql_str(f.name)}', '{f.dataType.simpleString()}', n{i}" for i, f in enumerate(fields))
    return counts.selectExpr(f"stack({len(fields)}, {stack}) AS (field_name, spark_type, non_null_values)")


def read_orders_pinned(spark: SparkSession, root: str, folder: str = "Internet-Orders") -> DataFrame:
    recs, _ = read_folder_csv(spark, root, folder, csv_lines.CsvOptions(schema=ORDER_LINE_SCHEMA))
    return recs


def scan_pinned_schema(spark: SparkSession, root: str, folder: str = "Internet-Orders") -> DataFrame:
    """Records, malformed records and money sums of well-formed records under the pinned schema."""
    recs = read_orders_pinned(spark, root, folder)
    good = ~F.col("_malformed")
    return recs.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_malformed"), F.lit(1))).alias("malformed"),
        F.sum(F.when(good, F.col("OrderQuantity"))).cast("bigint").alias("sum_quantity"),
        F.sum(F.when(good, F.col("SalesAmount"))).cast("decimal(28,2)").alias("sum_amount"),
    )


def csv_header_drift(spark: SparkSession, root: str, folder: str = "Internet-Orders") -> DataFrame:
    """Per distinct header line: files, records and the CustomerKey sum of well-formed records."""
    recs = read_orders_pinned(spark, root, folder)
    return recs.groupBy(F.col("_header").alias("header")).agg(
        F.count_distinct(csv_lines.FILE).alias("files"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(~F.col("_malformed"), F.col("CustomerKey"))).cast("decimal(38,0)").alias("sum_customer_key"),
    )


def rescue_malformed_records(spark: SparkSession, root: str, folder: str = "Internet-Orders") -> DataFrame:
    """Every malformed record with its file, physical line number and raw text."""
    recs = read_orders_pinned(spark, root, folder)
    return recs.filter(F.col("_malformed")).select(
        relpath_of(root, csv_lines.FILE).alias("relpath"),
        F.col(csv_lines.LINE).alias("line_number"),
        F.col(csv_lines.RAW).alias("raw_line"),
    )


def silver_cast_types(spark: SparkSession, root: str, folder: str = "Internet-Orders") -> DataFrame:
    """Per text column: the narrowest of int, bigint, double, string all values convert to, and int failures."""
    recs, cols = read_folder_csv(spark, root, folder, csv_lines.CsvOptions(infer=False))
    aggs = []
    for i, c in enumerate(cols):
        for t in ("int", "bigint", "double"):
            aggs.append(F.count(F.when(col(c).isNotNull() & col(c).try_cast(t).isNull(), F.lit(1))).alias(f"f{i}_{t}"))
    failed = recs.agg(*aggs)
    cast_type = {
        i: (f"CASE WHEN f{i}_int = 0 THEN 'int' WHEN f{i}_bigint = 0 THEN 'bigint' "
            f"WHEN f{i}_double = 0 THEN 'double' ELSE 'string' END")
        for i in range(len(cols))
    }
    stack = ", ".join(f"'{_sql_str(c)}', {cast_type[i]}, f{i}_int" for i, c in enumerate(cols))
    return failed.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, cast_type, failed_values)")


def cast_to_narrowest(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each text column to the narrowest of int, bigint, double that all its values convert to."""
    types = csv_lines.infer_types(records, columns)
    return records.select(*[col(c).try_cast(types[c]).alias(c) if types[c] != "string" else col(c) for c in columns]
                          + [col(c) for c in records.columns if c not in columns])


def ingest_lineage_columns(spark: SparkSession, root: str, load_ts: datetime.datetime,
                           folder: str = "Internet-Orders") -> DataFrame:
    """Records per source file name with the format and ingest date the loader stamps on them."""
    recs, cols = read_folder_csv(spark, root, folder, csv_lines.CsvOptions())
    recs = recs.withColumn("_rescued", F.when(F.col("_malformed"), F.col(csv_lines.RAW)))
    bronze = lineage.add_lineage(recs, cols, "csv", csv_lines.FILE, load_ts, "_rescued")
    return bronze.groupBy("_ingest_file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.first(SOURCE_FORMAT).alias(SOURCE_FORMAT),
        F.first(INGEST_DATE).alias(INGEST_DATE),
    )


def bronze_orders(spark: SparkSession, root: str, load_ts: datetime.datetime | None,
                  folder: str = "Internet-Orders") -> tuple[DataFrame, list[str]]:
    """Web-shop order lines under the pinned schema as bronze rows (lineage and hash, not de-duplicated)."""
    recs = read_orders_pinned(spark, root, folder)
    recs = recs.withColumn("_rescued", F.when(F.col("_malformed"), F.col(csv_lines.RAW)))
    payload = [f.name for f in ORDER_LINE_SCHEMA.fields]
    return lineage.add_lineage(recs, payload, "csv", csv_lines.FILE, load_ts, "_rescued"), payload


def quarantine_split(spark: SparkSession, root: str, database: str, location: str,
                     load_ts: datetime.datetime | None = None, table: str = "internet_orders") -> DataFrame:
    """Load the order files into bronze, then move rescued rows into ``<table>_quarantine``.

    The split reads the written bronze table once; the files are scanned only
    by the load.
    """
    from strata.operators.sinks import write_table

    bronze, _ = bronze_orders(spark, root, load_ts)
    staged_name = qualified(database, f"{table}_staged")
    write_table(dedupe.dedupe_by_hash(bronze), staged_name, f"{location}/{table}_staged",
                partition_by=[INGEST_DATE])
    staged = spark.table(staged_name)
    good_name, bad_name = qualified(database, table), qualified(database, f"{table}_quarantine")
    write_table(staged.filter(F.col(RESCUED).isNull()), good_name, f"{location}/{table}", partition_by=[INGEST_DATE])
    write_table(staged.filter(F.col(RESCUED).isNotNull()), bad_name, f"{location}/{table}_quarantine",
                partition_by=[INGEST_DATE])
    spark.sql(f"DROP TABLE {staged_name}")
    return local_frame(spark, 
        [(table, spark.table(good_name).count()), (f"{table}_quarantine", spark.table(bad_name).count())],
        "table_name string, rows bigint",
    )


def schema_merge_append(spark: SparkSession, root: str, database: str, location: str,
                        load_ts: datetime.datetime | None = None, new_column: str = "PromoCode",
                        table: str = "internet_orders") -> DataFrame:
    """Append files without ``new_column`` first, then files with it, widening the table in place.

    Each load has its own load time, so the rows of a load are found again by
    ``_ingest_ts`` after the second load.
    """
    recs = read_orders_pinned(spark, root)
    recs = recs.withColumn("_rescued", F.when(F.col("_malformed"), F.col(csv_lines.RAW)))
    has_new = F.array_contains(csv_lines.HEADER_NAMES, new_column)
    payload = [f.name for f in ORDER_LINE_SCHEMA.fields]
    older = [c for c in payload if c != new_column]
    name = qualified(database, table)
    path = f"{location}/{table}"
    first = load_ts or datetime.datetime.now(datetime.timezone.utc)
    loads = [
        (1, first, recs.filter(~has_new), older),
        (2, first + datetime.timedelta(seconds=1), recs.filter(has_new), payload),
    ]
    added = {}
    for i, ts, part, cols in loads:
        before = spark.table(name).count() if spark.catalog.tableExists(name) else 0
        append_with_new_columns(lineage.add_lineage(part, cols, "csv", csv_lines.FILE, ts, "_rescued"), name, path,
                                partition_by=[INGEST_DATE])
        added[i] = (ts, spark.table(name).count() - before)
    t = spark.table(name)
    rows = []
    for i, (ts, n) in added.items():
        set_count = t.filter(F.col("_ingest_ts") == lineage.load_time(ts)).agg(F.count(F.col(new_column))).collect()[0][0]
        rows.append((i, n, set_count))
    return local_frame(spark, rows, "load int, rows bigint, promo_code_set bigint")
