"""Data-quality and freshness reports over the bronze snowflake.

Every report is one Spark plan over whole tables: per-table aggregates are
unioned (one row per table or link), joins are made between pre-aggregated
key counts so repeated keys are counted, not multiplied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.bronze_columns import FILE_PATH, INGEST_DATE, INGEST_TS, RESCUED, payload_columns
from strata.functions.columns import col
from strata.functions.dates import date_key_month, date_key_to_date
from strata.operators import cleaning, dedupe
from strata.sources import tables as T
from strata.session import local_frame


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def candidate_key_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bronze table: the key the name heuristic would pick, rows, and distinct non-NULL key values."""
    frames = []
    for name in T.BRONZE_TABLES:
        df = T.read_table(spark, source_dir, name)
        key = cleaning.candidate_key(df.columns)
        distinct = F.count_distinct(col(key)) if key else F.lit(None).cast("bigint")
        frames.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.lit(key).cast("string").alias("candidate_key"),
                F.count(F.lit(1)).alias("rows"),
                distinct.cast("bigint").alias("distinct_keys"),
            )
        )
    return _union(frames)


# (child table, child column, parent table, parent column) of the snowflake.
SNOWFLAKE_LINKS = [
    (T.FACT_INTERNET, "OrderDateKey", T.DIM_DATE, "DateKey"),
    (T.FACT_INTERNET, "ProductKey", T.DIM_PRODUCT, "ProductKey"),
    (T.FACT_INTERNET, "CustomerKey", T.DIM_CUSTOMER, "CustomerKey"),
    (T.FACT_RESELLER, "OrderDateKey", T.DIM_DATE, "DateKey"),
    (T.FACT_RESELLER, "ProductKey", T.DIM_PRODUCT, "ProductKey"),
    (T.DIM_PRODUCT, "ProductSubcategoryKey", T.DIM_SUBCATEGORY, "ProductSubcategoryKey"),
    (T.DIM_SUBCATEGORY, "ProductCategoryKey", T.DIM_CATEGORY, "ProductCategoryKey"),
    (T.DIM_CUSTOMER, "GeographyKey", T.DIM_GEOGRAPHY, "GeographyKey"),
]


def link_misses(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, link: str) -> DataFrame:
    """One row for a foreign-key link: rows, NULL keys, unmatched rows and keys, repeated parent keys.

    Both sides are first reduced to (key, count), so the full outer join sees
    each key once; a key holding many rows costs one row here.
    """
    kid = child.groupBy(col(child_col).cast("bigint").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    par = (
        parent.filter(col(parent_col).isNotNull())
        .groupBy(col(parent_col).cast("bigint").alias("k"))
        .agg(F.count(F.lit(1)).alias("m"))
    )
    j = kid.join(par, kid["k"] == par["k"], "full_outer").select(
        kid["k"].alias("ck"), kid["n"], par["m"]
    )
    missing = F.col("ck").isNotNull() & F.col("n").isNotNull() & F.col("m").isNull()
    return j.agg(
        F.lit(link).alias("link"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("ck").isNull() & F.col("n").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_keys"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count(F.when(missing, F.lit(1))).cast("bigint").alias("unmatched_keys"),
        F.count(F.when(F.col("m") > 1, F.lit(1))).cast("bigint").alias("repeated_parent_keys"),
    )


def dimension_miss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL keys, dangling keys and repeated parent keys for every link of the snowflake."""
    frames = [
        link_misses(
            T.read_table(spark, source_dir, ct), cc, T.read_table(spark, source_dir, pt), pc, f"{ct}.{cc}"
        )
        for ct, cc, pt, pc in SNOWFLAKE_LINKS
    ]
    return _union(frames)


def ingest_date_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, files and last load time per bronze table and ingest date."""
    frames = [
        T.read_table(spark, source_dir, n).select(
            F.lit(n).alias("table_name"), col(INGEST_DATE), col(FILE_PATH), col(INGEST_TS)
        )
        for n in T.BRONZE_TABLES
    ]
    return (
        _union(frames)
        .groupBy("table_name", INGEST_DATE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(col(FILE_PATH)).alias("files"),
            F.max(col(INGEST_TS)).alias("last_ingest_ts"),
        )
    )


def late_arrival_report(spark: SparkSession, source_dir: str, late_after_days: int = 30) -> DataFrame:
    """How many days after the order date each sales line reached bronze, per channel and order month."""
    frames = []
    for name, channel in ((T.FACT_INTERNET, "Internet"), (T.FACT_RESELLER, "Reseller")):
        df = T.read_table(spark, source_dir, name).filter(F.col("OrderDateKey").isNotNull())
        frames.append(
            df.select(
                F.lit(channel).alias("channel"),
                date_key_month(F.col("OrderDateKey")).alias("order_month"),
                F.datediff(col(INGEST_DATE), date_key_to_date(F.col("OrderDateKey"))).alias("delay_days"),
            )
        )
    return (
        _union(frames)
        .groupBy("channel", "order_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("delay_days") > late_after_days, F.lit(1))).alias("late_rows"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
    )


def drop_all_null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in, removed and out when rows with an all-NULL payload leave fact_internet_sales."""
    df = T.read_table(spark, source_dir, T.FACT_INTERNET)
    kept = cleaning.any_set(payload_columns(df))
    return _in_removed_out(df, kept)


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in, removed and out when reseller rows with an incomplete order-line key leave."""
    df = T.read_table(spark, source_dir, T.FACT_RESELLER)
    kept = F.col("SalesOrderNumber").isNotNull() & F.col("SalesOrderLineNumber").isNotNull()
    return _in_removed_out(df, kept)


def _in_removed_out(df: DataFrame, kept) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(~kept, F.lit(1))).alias("rows_removed"),
        F.count(F.when(kept, F.lit(1))).alias("rows_out"),
    )


def drop_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct payloads of dim_product, bronze columns left out."""
    df = T.read_table(spark, source_dir, T.DIM_PRODUCT)
    return df.select(*[col(c) for c in payload_columns(df)]).distinct()


def drop_metadata_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver schema of fact_internet_sales: payload columns in order, then the silver stamp."""
    df = cleaning.stamp_silver(cleaning.drop_metadata_columns(T.read_table(spark, source_dir, T.FACT_INTERNET)))
    rows = [(i + 1, c) for i, c in enumerate(df.columns)]
    return local_frame(spark, rows, "position int, column_name string")


def dedupe_by_key_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of each customer: newest load, then greatest file path."""
    df = T.read_table(spark, source_dir, T.DIM_CUSTOMER).filter(F.col("CustomerKey").isNotNull())
    slim = df.select("CustomerKey", "EmailAddress", "GeographyKey", INGEST_TS, FILE_PATH)
    return dedupe.latest_per_key(slim, ["CustomerKey"]).select("CustomerKey", "EmailAddress", "GeographyKey", INGEST_TS)


def dedupe_by_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """One load's rows kept once per record hash (earliest load, then smallest path)."""
    df = T.read_table(spark, source_dir, T.FACT_INTERNET)
    hashed = dedupe.with_record_hash(df, payload_columns(df) + [RESCUED])
    per_hash = hashed.groupBy("_input_record_hash").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(col(INGEST_TS), col(FILE_PATH))).alias("kept")
    )
    return per_hash.agg(
        F.sum("n").cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        F.count(F.when(F.col(f"kept.{FILE_PATH}").endswith("_resend.csv"), F.lit(1))).alias("kept_resend"),
    )


def record_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct payloads and distinct hashes of fact_reseller_sales (the last two agree)."""
    df = T.read_table(spark, source_dir, T.FACT_RESELLER)
    payload = payload_columns(df)
    hashed = dedupe.with_record_hash(df, payload)
    return hashed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[col(c) for c in payload])).alias("distinct_payloads"),
        F.count_distinct("_input_record_hash").alias("distinct_hashes"),
    )


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per input table; fails when a required table is missing or empty."""
    names = list(T.BRONZE_TABLES) + [T.LANDED_FILES]
    frames = [
        T.read_table(spark, source_dir, n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for n in names
    ]
    counts = _union(frames).withColumn("non_empty", F.col("rows") > 0)
    empty = [r["table_name"] for r in counts.filter(~F.col("non_empty")).collect()]
    if empty:
        raise RuntimeError(f"required tables are empty: {empty}")
    return counts


def load_kind(path_col: str = FILE_PATH):
    """'resend' for files re-sent under a ``_resend`` name, 'fix' for ``_fix`` corrections, else 'original'."""
    p = F.col(path_col)
    return (
        F.when(p.rlike(r"_resend\.[^./]+$"), F.lit("resend"))
        .when(p.rlike(r"_fix\.[^./]+$"), F.lit("fix"))
        .otherwise(F.lit("original"))
    )


def resend_fix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of both sales facts per ingest month and load kind (original, re-sent, correction).

    Shows how much of each month's load repeats earlier files or corrects
    earlier lines, and how many rows carry rescued raw text.
    """
    frames = []
    for name in (T.FACT_INTERNET, T.FACT_RESELLER):
        df = T.read_table(spark, source_dir, name)
        rescued = col(RESCUED) if RESCUED in df.columns else F.lit(None).cast("string")
        frames.append(df.select(
            F.lit(name).alias("table_name"),
            F.date_format(col(INGEST_DATE), "yyyyMM").alias("ingest_month"),
            load_kind().alias("load_kind"),
            F.concat_ws("#", "SalesOrderNumber", F.col("SalesOrderLineNumber").cast("string")).alias("_line"),
            (F.col("SalesOrderNumber").isNotNull() & F.col("SalesOrderLineNumber").isNotNull()).alias("_keyed"),
            rescued.alias("_rescued"),
        ))
    return _union(frames).groupBy("table_name", "ingest_month", "load_kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("_keyed"), F.col("_line"))).alias("order_lines"),
        F.count(F.col("_rescued")).alias("rescued_rows"),
    )

# Reference SQL (DuckDB dialect) for the reports, over views named after the
# source tables.  Tests compare the Spark reports with it.
INTERNET_PAYLOAD_SQL = (
    "SalesOrderNumber, SalesOrderLineNumber, ProductKey, CustomerKey, OrderDateKey, DueDateKey, ShipDateKey, "
    "PromotionKey, CurrencyKey, SalesTerritoryKey, OrderQuantity, UnitPrice, UnitPriceDiscountPct, SalesAmount, "
    "TotalProductCost, TaxAmt, Freight, CustomerComment"
)
RESELLER_PAYLOAD_SQL = (
    "SalesOrderNumber, SalesOrderLineNumber, ProductKey, ResellerKey, EmployeeKey, OrderDateKey, DueDateKey, "
    "ShipDateKey, PromotionKey, CurrencyKey, SalesTerritoryKey, OrderQuantity, UnitPrice, UnitPriceDiscountPct, "
    "SalesAmount, TotalProductCost, TaxAmt, Freight, CustomerPONumber, shipping"
)
PRODUCT_PAYLOAD_SQL = (
    "ProductKey, ProductAlternateKey, ProductSubcategoryKey, EnglishProductName, Color, StandardCost, ListPrice, "
    "Size, Weight, StartDate, EndDate, Status"
)

CANDIDATE_KEY_DETECTION_SQL = """
SELECT 'fact_internet_sales' AS table_name, 'ProductKey' AS candidate_key, COUNT(*) AS rows,
       COUNT(DISTINCT ProductKey) AS distinct_keys FROM fact_internet_sales
UNION ALL SELECT 'fact_reseller_sales', 'ProductKey', COUNT(*), COUNT(DISTINCT ProductKey) FROM fact_reseller_sales
UNION ALL SELECT 'dim_customer', 'CustomerKey', COUNT(*), COUNT(DISTINCT CustomerKey) FROM dim_customer
UNION ALL SELECT 'dim_product', 'ProductKey', COUNT(*), COUNT(DISTINCT ProductKey) FROM dim_product
UNION ALL SELECT 'dim_product_subcategory', 'ProductSubcategoryKey', COUNT(*), COUNT(DISTINCT ProductSubcategoryKey)
          FROM dim_product_subcategory
UNION ALL SELECT 'dim_product_category', 'ProductCategoryKey', COUNT(*), COUNT(DISTINCT ProductCategoryKey)
          FROM dim_product_category
UNION ALL SELECT 'dim_date', 'DateKey', COUNT(*), COUNT(DISTINCT DateKey) FROM dim_date
UNION ALL SELECT 'dim_geography', 'GeographyKey', COUNT(*), COUNT(DISTINCT GeographyKey) FROM dim_geography
"""


def _link_sql(child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"""
SELECT '{child}.{ccol}' AS link, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE c.{ccol} IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE c.{ccol} IS NOT NULL AND c.{ccol} NOT IN (SELECT {pcol} FROM {parent}
                                                                   WHERE {pcol} IS NOT NULL)) AS unmatched_rows,
       COUNT(DISTINCT c.{ccol}) FILTER (WHERE c.{ccol} NOT IN (SELECT {pcol} FROM {parent}
                                                             WHERE {pcol} IS NOT NULL)) AS unmatched_keys,
       (SELECT COUNT(*) FROM (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL
                              GROUP BY {pcol} HAVING COUNT(*) > 1)) AS repeated_parent_keys
FROM {child} c"""


DIMENSION_MISS_REPORT_SQL = "\nUNION ALL".join(
    _link_sql(c, cc, p, pc)
    for c, cc, p, pc in [
        ("fact_internet_sales", "OrderDateKey", "dim_date", "DateKey"),
        ("fact_internet_sales", "ProductKey", "dim_product", "ProductKey"),
        ("fact_internet_sales", "CustomerKey", "dim_customer", "CustomerKey"),
        ("fact_reseller_sales", "OrderDateKey", "dim_date", "DateKey"),
        ("fact_reseller_sales", "ProductKey", "dim_product", "ProductKey"),
        ("dim_product", "ProductSubcategoryKey", "dim_product_subcategory", "ProductSubcategoryKey"),
        ("dim_product_subcategory", "ProductCategoryKey", "dim_product_category", "ProductCategoryKey"),
        ("dim_customer", "GeographyKey", "dim_geography", "GeographyKey"),
    ]
)

INGEST_DATE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, p_ingest_date, COUNT(*) AS rows, COUNT(DISTINCT _ingest_file_path) AS files, "
    f"MAX(_ingest_ts) AS last_ingest_ts FROM {t} GROUP BY p_ingest_date"
    for t in T.BRONZE_TABLES
)

LATE_ARRIVAL_REPORT_SQL = """
WITH lines AS (
  SELECT 'Internet' AS channel, OrderDateKey, p_ingest_date FROM fact_internet_sales WHERE OrderDateKey IS NOT NULL
  UNION ALL
  SELECT 'Reseller', OrderDateKey, p_ingest_date FROM fact_reseller_sales WHERE OrderDateKey IS NOT NULL
), d AS (
  SELECT channel, CAST(OrderDateKey // 100 AS VARCHAR) AS order_month,
         date_diff('day', strptime(CAST(OrderDateKey AS VARCHAR), '%Y%m%d')::DATE, p_ingest_date) AS delay_days
  FROM lines
)
SELECT channel, order_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay_days > 30) AS late_rows,
       CAST(MAX(delay_days) AS INTEGER) AS max_delay_days
FROM d GROUP BY channel, order_month
"""

DROP_ALL_NULL_ROWS_SQL = f"""
SELECT COUNT(*) AS rows_in,
       COUNT(*) FILTER (WHERE COALESCE({INTERNET_PAYLOAD_SQL}) IS NULL) AS rows_removed,
       COUNT(*) FILTER (WHERE COALESCE({INTERNET_PAYLOAD_SQL}) IS NOT NULL) AS rows_out
FROM (SELECT {', '.join(f'CAST({c.strip()} AS VARCHAR) AS {c.strip()}' for c in INTERNET_PAYLOAD_SQL.split(','))}
      FROM fact_internet_sales)
"""

DROP_NULL_KEYS_SQL = """
SELECT COUNT(*) AS rows_in,
       COUNT(*) FILTER (WHERE SalesOrderNumber IS NULL OR SalesOrderLineNumber IS NULL) AS rows_removed,
       COUNT(*) FILTER (WHERE SalesOrderNumber IS NOT NULL AND SalesOrderLineNumber IS NOT NULL) AS rows_out
FROM fact_reseller_sales
"""

DROP_EXACT_DUPLICATES_SQL = f"SELECT DISTINCT {PRODUCT_PAYLOAD_SQL} FROM dim_product"

DROP_METADATA_COLUMNS_SQL = f"""
SELECT CAST(ordinality AS INTEGER) AS position, column_name
FROM unnest(string_split('{INTERNET_PAYLOAD_SQL.replace(' ', '')},_silver_loaded_at', ','))
     WITH ORDINALITY AS t(column_name, ordinality)
"""

DEDUPE_BY_KEY_LATEST_SQL = """
SELECT CustomerKey, EmailAddress, GeographyKey, _ingest_ts
FROM dim_customer WHERE CustomerKey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CustomerKey ORDER BY _ingest_ts DESC, _ingest_file_path DESC,
                                                         EmailAddress DESC NULLS LAST, GeographyKey DESC NULLS LAST) = 1
"""

DEDUPE_BY_HASH_SQL = f"""
WITH g AS (
  SELECT {INTERNET_PAYLOAD_SQL}, _rescued_data, COUNT(*) AS n,
         arg_min(_ingest_file_path, (_ingest_ts, _ingest_file_path)) AS kept_path
  FROM fact_internet_sales GROUP BY ALL
)
SELECT SUM(n) AS rows_in, COUNT(*) AS rows_out,
       COUNT(*) FILTER (WHERE kept_path LIKE '%\\_resend.csv' ESCAPE '\\') AS kept_resend
FROM g
"""

RECORD_HASH_SQL = f"""
SELECT (SELECT COUNT(*) FROM fact_reseller_sales) AS rows,
       COUNT(*) AS distinct_payloads, COUNT(*) AS distinct_hashes
FROM (SELECT DISTINCT {RESELLER_PAYLOAD_SQL} FROM fact_reseller_sales)
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows, COUNT(*) > 0 AS non_empty FROM {t}"
    for t in list(T.BRONZE_TABLES) + [T.LANDED_FILES]
)

RESEND_FIX_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, strftime(p_ingest_date, '%Y%m') AS ingest_month,
       CASE WHEN regexp_matches(_ingest_file_path, '_resend\\.[^./]+$') THEN 'resend'
            WHEN regexp_matches(_ingest_file_path, '_fix\\.[^./]+$') THEN 'fix' ELSE 'original' END AS load_kind,
       COUNT(*) AS rows,
       COUNT(DISTINCT CASE WHEN SalesOrderNumber IS NOT NULL AND SalesOrderLineNumber IS NOT NULL
                           THEN SalesOrderNumber || '#' || CAST(SalesOrderLineNumber AS VARCHAR) END) AS order_lines,
       COUNT({rescued}) AS rescued_rows
FROM {t} GROUP BY ALL"""
    for t, rescued in ((T.FACT_INTERNET, "_rescued_data"), (T.FACT_RESELLER, "NULL"))
)
