"""Customer and product views: lifetime value, cohorts, current versions, changes.

``Current`` rows are chosen per key by the newest ``_ingest_ts`` and then the
greatest ``_ingest_file_path`` through an aggregate (see
``strata.operators.dedupe``), so hot keys are reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.bronze_columns import FILE_PATH, INGEST_TS, payload_columns
from strata.functions.columns import col
from strata.functions.dates import date_key_month, date_key_to_date, month_index
from strata.operators import dedupe
from strata.operators.sizing import broadcast_if_small
from strata.sources import tables as T

CUSTOMER_LTV_VIEW = "customer_ltv"
DEFAULT_LG_K = 14


def web_purchases(internet: DataFrame) -> DataFrame:
    """Web-shop lines that name a customer, an order and an order date."""
    return internet.filter(
        F.col("CustomerKey").isNotNull() & F.col("SalesOrderNumber").isNotNull() & F.col("OrderDateKey").isNotNull()
    )


def current_geography_of_customers(dim_customer: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """CustomerKey -> country, state_province, city of the customer's current geography."""
    cust = dedupe.latest_per_key(
        dim_customer.filter(F.col("CustomerKey").isNotNull()).select(
            "CustomerKey", INGEST_TS, FILE_PATH, "GeographyKey"
        ),
        ["CustomerKey"],
        order=(INGEST_TS, FILE_PATH, "GeographyKey"),
    )
    geo = dedupe.latest_per_key(
        dim_geography.filter(F.col("GeographyKey").isNotNull()).select(
            "GeographyKey",
            INGEST_TS,
            FILE_PATH,
            F.col("EnglishCountryRegionName").alias("country"),
            F.col("StateProvinceName").alias("state_province"),
            F.col("City").alias("city"),
        ),
        ["GeographyKey"],
    ).select("GeographyKey", "country", "state_province", "city")
    return cust.join(broadcast_if_small(geo), "GeographyKey", "left").select(
        "CustomerKey", "country", "state_province", "city"
    )


def customer_ltv_frame(internet: DataFrame, dim_customer: DataFrame, dim_geography: DataFrame) -> DataFrame:
    p = web_purchases(internet).withColumn("order_date", date_key_to_date(F.col("OrderDateKey")))
    per_customer = p.groupBy("CustomerKey").agg(
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
        F.count_distinct("SalesOrderNumber").alias("orders"),
        F.sum("SalesAmount").alias("revenue"),
        F.sum(F.col("SalesAmount") - F.col("TotalProductCost")).alias("gross_margin"),
    )
    gap = F.when(
        F.col("orders") > 1,
        F.datediff("last_purchase_date", "first_purchase_date").cast("double") / (F.col("orders") - 1),
    )
    geo = current_geography_of_customers(dim_customer, dim_geography)
    return per_customer.join(geo, "CustomerKey", "left").select(
        "CustomerKey",
        "first_purchase_date",
        "last_purchase_date",
        "orders",
        "revenue",
        "gross_margin",
        gap.alias("avg_days_between_orders"),
        "country",
        "state_province",
        "city",
    )


def customer_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime value per web customer, published as the replaceable view ``customer_ltv``."""
    df = customer_ltv_frame(
        T.read_table(spark, source_dir, T.FACT_INTERNET),
        T.read_table(spark, source_dir, T.DIM_CUSTOMER),
        T.read_table(spark, source_dir, T.DIM_GEOGRAPHY),
    )
    df.createOrReplaceTempView(CUSTOMER_LTV_VIEW)
    return spark.table(CUSTOMER_LTV_VIEW)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct web customers per first-purchase month and months since it."""
    internet = T.read_table(spark, source_dir, T.FACT_INTERNET)
    months = (
        internet.filter(F.col("CustomerKey").isNotNull() & F.col("OrderDateKey").isNotNull())
        .select("CustomerKey", date_key_month(F.col("OrderDateKey")).alias("month"))
        .distinct()
    )
    first = months.groupBy("CustomerKey").agg(F.min(month_index(F.col("month"))).alias("cohort_idx"))
    active = months.join(first, "CustomerKey").select(
        "CustomerKey",
        "cohort_idx",
        (month_index(F.col("month")) - F.col("cohort_idx")).cast("int").alias("months_since"),
    )
    cohort_month = (
        (F.floor(F.col("cohort_idx") / 12) * 100 + (F.col("cohort_idx") % 12) + 1).cast("bigint").cast("string")
    )
    return (
        active.groupBy("cohort_idx", "months_since")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(cohort_month.alias("cohort_month"), "months_since", "customers")
    )


def approx_distinct(column: str, lg_config_k: int = DEFAULT_LG_K):
    """Distinct-count estimate from a mergeable HLL sketch (DataSketches).

    Small groups stay in the sketch's exact list/set modes, large ones use
    2^lg_config_k buckets (relative standard error about 1.04 / 2^(lg_k/2),
    0.8% at the default), and per-partition sketches are merged after the
    shuffle so no group is collected whole.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("double")


def customer_count_approx(spark: SparkSession, source_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct buying customers per order month."""
    internet = T.read_table(spark, source_dir, T.FACT_INTERNET)
    return (
        internet.filter(F.col("CustomerKey").isNotNull() & F.col("OrderDateKey").isNotNull())
        .groupBy(date_key_month(F.col("OrderDateKey")).alias("yyyymm"))
        .agg(approx_distinct("CustomerKey", lg_config_k).alias("customers_approx"))
    )


def monthly_orders_approx(spark: SparkSession, source_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct orders per month and channel."""
    from strata.operators.sales import fact_lines, month_dimension

    lines = fact_lines(T.read_table(spark, source_dir, T.FACT_INTERNET), "Internet").unionByName(
        fact_lines(T.read_table(spark, source_dir, T.FACT_RESELLER), "Reseller")
    )
    months = broadcast_if_small(month_dimension(T.read_table(spark, source_dir, T.DIM_DATE)))
    joined = lines.join(months, lines["OrderDateKey"] == months["DateKey"], "left")
    return joined.groupBy("yyyymm", "channel").agg(
        approx_distinct("SalesOrderNumber", lg_config_k).alias("orders_approx")
    )


def product_hierarchy_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per product with its trimmed name, subcategory and category."""

    def current(name: str, key: str) -> DataFrame:
        df = T.read_table(spark, source_dir, name).filter(col(key).isNotNull())
        return dedupe.latest_per_key(df, [key])

    product = current(T.DIM_PRODUCT, "ProductKey").select(
        "ProductKey",
        F.regexp_replace("EnglishProductName", r"^\s+|\s+$", "").alias("product_name"),
        "ProductSubcategoryKey",
    )
    sub = current(T.DIM_SUBCATEGORY, "ProductSubcategoryKey").select(
        "ProductSubcategoryKey", F.col("EnglishProductSubcategoryName").alias("subcategory"), "ProductCategoryKey"
    )
    cat = current(T.DIM_CATEGORY, "ProductCategoryKey").select(
        "ProductCategoryKey", F.col("EnglishProductCategoryName").alias("category")
    )
    return (
        product.join(broadcast_if_small(sub), "ProductSubcategoryKey", "left")
        .join(broadcast_if_small(cat), "ProductCategoryKey", "left")
        .select("ProductKey", "product_name", "subcategory", "category")
    )


def snapshot_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys inserted, deleted or updated between two snapshots (payload compared NULL-safely)."""
    payload = [c for c in new.columns if c not in keys]
    o = old.select(*[col(k) for k in keys], F.lit(True).alias("_old"), F.struct(*[col(c) for c in payload]).alias("_o"))
    n = new.select(*[col(k) for k in keys], F.lit(True).alias("_new"), F.struct(*[col(c) for c in payload]).alias("_n"))
    j = o.join(n, keys, "full_outer")
    kind = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("delete"))
        .when(~F.col("_o").eqNullSafe(F.col("_n")), F.lit("update"))
    )
    return j.select(*[col(k) for k in keys], kind.alias("change_type")).filter(F.col("change_type").isNotNull())


def table_changes(spark: SparkSession, source_dir: str, cutoff: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Customers inserted, deleted or updated between the snapshot before ``cutoff`` (UTC) and now."""
    df = T.read_table(spark, source_dir, T.DIM_CUSTOMER).filter(F.col("CustomerKey").isNotNull())
    payload = payload_columns(df)
    cols = payload + [INGEST_TS, FILE_PATH]
    before = df.filter(F.col(INGEST_TS) < F.lit(cutoff).cast("timestamp")).select(*cols)
    old = dedupe.latest_per_key(before, ["CustomerKey"]).select(*payload)
    new = dedupe.latest_per_key(df.select(*cols), ["CustomerKey"]).select(*payload)
    return snapshot_changes(old, new, ["CustomerKey"])


# Reference SQL (DuckDB dialect) for the customer and product views.
CUSTOMER_LTV_SQL = """
WITH p AS (
  SELECT CustomerKey, SalesOrderNumber, SalesAmount, TotalProductCost,
         try_strptime(CAST(OrderDateKey AS VARCHAR), '%Y%m%d')::DATE AS d
  FROM fact_internet_sales
  WHERE CustomerKey IS NOT NULL AND SalesOrderNumber IS NOT NULL AND OrderDateKey IS NOT NULL
), agg AS (
  SELECT CustomerKey, MIN(d) AS first_purchase_date, MAX(d) AS last_purchase_date,
         COUNT(DISTINCT SalesOrderNumber) AS orders, SUM(SalesAmount) AS revenue,
         SUM(SalesAmount - TotalProductCost) AS gross_margin
  FROM p GROUP BY CustomerKey
), cust AS (
  SELECT CustomerKey, GeographyKey FROM dim_customer WHERE CustomerKey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerKey
                             ORDER BY _ingest_ts DESC, _ingest_file_path DESC, GeographyKey DESC NULLS LAST) = 1
), geo AS (
  SELECT GeographyKey, EnglishCountryRegionName AS country, StateProvinceName AS state_province, City AS city
  FROM dim_geography WHERE GeographyKey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY GeographyKey ORDER BY _ingest_ts DESC, _ingest_file_path DESC,
      EnglishCountryRegionName DESC NULLS LAST, StateProvinceName DESC NULLS LAST, City DESC NULLS LAST) = 1
)
SELECT a.CustomerKey, first_purchase_date, last_purchase_date, orders, revenue, gross_margin,
       CASE WHEN orders > 1 THEN CAST(date_diff('day', first_purchase_date, last_purchase_date) AS DOUBLE)
                                 / (orders - 1) END AS avg_days_between_orders,
       g.country, g.state_province, g.city
FROM agg a LEFT JOIN cust c ON a.CustomerKey = c.CustomerKey LEFT JOIN geo g ON c.GeographyKey = g.GeographyKey
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT CustomerKey, OrderDateKey // 100 AS ym FROM fact_internet_sales
  WHERE CustomerKey IS NOT NULL AND OrderDateKey IS NOT NULL
), c AS (
  SELECT CustomerKey, ym, MIN(ym) OVER (PARTITION BY CustomerKey) AS cohort FROM m
)
SELECT CAST(cohort AS VARCHAR) AS cohort_month,
       CAST((ym // 100 * 12 + ym % 100) - (cohort // 100 * 12 + cohort % 100) AS INTEGER) AS months_since,
       COUNT(*) AS customers
FROM c GROUP BY ALL
"""

PRODUCT_HIERARCHY_FLATTEN_SQL = """
WITH p AS (
  SELECT * FROM dim_product WHERE ProductKey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductKey ORDER BY _ingest_ts DESC, _ingest_file_path DESC) = 1
), s AS (
  SELECT * FROM dim_product_subcategory WHERE ProductSubcategoryKey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductSubcategoryKey ORDER BY _ingest_ts DESC, _ingest_file_path DESC) = 1
), c AS (
  SELECT * FROM dim_product_category WHERE ProductCategoryKey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductCategoryKey ORDER BY _ingest_ts DESC, _ingest_file_path DESC) = 1
)
SELECT p.ProductKey, regexp_replace(p.EnglishProductName, '^\\s+|\\s+$', '', 'g') AS product_name,
       s.EnglishProductSubcategoryName AS subcategory, c.EnglishProductCategoryName AS category
FROM p LEFT JOIN s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
       LEFT JOIN c ON s.ProductCategoryKey = c.ProductCategoryKey
"""

_CUSTOMER_PAYLOAD = (
    "CustomerKey, CustomerAlternateKey, FirstName, LastName, BirthDate, MaritalStatus, Gender, EmailAddress, "
    "Phone, YearlyIncome, TotalChildren, GeographyKey, address, interests"
)

# Rows tied on load time and path are decided by the remaining columns, largest first, as the job does.
_TIE_BREAK = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _CUSTOMER_PAYLOAD.split(",")[1:])

TABLE_CHANGES_SQL = f"""
WITH o AS (
  SELECT {_CUSTOMER_PAYLOAD} FROM dim_customer
  WHERE CustomerKey IS NOT NULL AND _ingest_ts < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY CustomerKey ORDER BY _ingest_ts DESC, _ingest_file_path DESC,
                             {_TIE_BREAK}) = 1
), n AS (
  SELECT {_CUSTOMER_PAYLOAD} FROM dim_customer WHERE CustomerKey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerKey ORDER BY _ingest_ts DESC, _ingest_file_path DESC,
                             {_TIE_BREAK}) = 1
)
SELECT COALESCE(n.CustomerKey, o.CustomerKey) AS CustomerKey,
       CASE WHEN o.CustomerKey IS NULL THEN 'insert' WHEN n.CustomerKey IS NULL THEN 'delete' ELSE 'update' END
         AS change_type
FROM o FULL OUTER JOIN n ON o.CustomerKey = n.CustomerKey
WHERE o.CustomerKey IS NULL OR n.CustomerKey IS NULL
   OR ({' OR '.join(f'o.{c.strip()} IS DISTINCT FROM n.{c.strip()}' for c in _CUSTOMER_PAYLOAD.split(','))})
"""

CUSTOMER_COUNT_EXACT_SQL = """
SELECT CAST(OrderDateKey // 100 AS VARCHAR) AS yyyymm, CAST(COUNT(DISTINCT CustomerKey) AS DOUBLE) AS customers
FROM fact_internet_sales WHERE CustomerKey IS NOT NULL AND OrderDateKey IS NOT NULL GROUP BY ALL
"""
