"""Customers through time: where each lived when ordering, and a view without personal data.

Every loaded row of a customer is a version.  The history gives each version
the days it holds for, from ``valid_from`` up to but not including
``valid_to``; a NULL bound is open.  The oldest version also holds for all
days before it, so every day has exactly one version.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.bronze_columns import FILE_PATH, INGEST_TS
from strata.functions.dates import date_key_to_date, utc_date
from strata.operators import dedupe
from strata.operators.sinks import qualified, write_table
from strata.operators.sizing import broadcast_if_small
from strata.session import new_database, new_run_dir
from strata.sources import tables as T


def customer_versions(dim_customer: DataFrame) -> DataFrame:
    """``(CustomerKey, GeographyKey, valid_from, valid_to)`` without gaps or overlaps.

    Of several versions of one day the last one holds for that day.
    """
    known = dim_customer.filter(F.col("CustomerKey").isNotNull()).select("CustomerKey", "GeographyKey", INGEST_TS, FILE_PATH)
    versions = dedupe.latest_per_key(known, ["CustomerKey", INGEST_TS], order=(FILE_PATH, "GeographyKey"))
    in_order = Window.partitionBy("CustomerKey").orderBy(INGEST_TS)
    day = utc_date(F.col(INGEST_TS))
    ranges = versions.select(
        "CustomerKey", "GeographyKey",
        F.when(F.row_number().over(in_order) > 1, day).alias("valid_from"),
        F.lead(day).over(in_order).alias("valid_to"))
    replaced_same_day = F.coalesce(F.col("valid_from") == F.col("valid_to"), F.lit(False))
    return ranges.filter(~replaced_same_day)


def sales_by_country(internet: DataFrame, history: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Lines and revenue per order month and the country its customer lived in on the order date.

    Lines are added up per customer and day first: a busy customer, or the
    lines without one, are few rows by the time they are joined.
    """
    daily = (internet.select("CustomerKey", "SalesAmount", date_key_to_date(F.col("OrderDateKey")).alias("day"))
             .filter(F.col("day").isNotNull())
             .groupBy("CustomerKey", "day").agg(F.count(F.lit(1)).alias("lines"), F.sum("SalesAmount").alias("revenue")))
    geography = dedupe.latest_per_key(
        dim_geography.filter(F.col("GeographyKey").isNotNull()).select(
            "GeographyKey", INGEST_TS, FILE_PATH, F.col("EnglishCountryRegionName").alias("country")),
        ["GeographyKey"], order=(INGEST_TS, FILE_PATH, "country")).select("GeographyKey", "country")
    held = history.join(broadcast_if_small(geography), "GeographyKey", "left").select(
        F.col("CustomerKey").alias("_customer"), "country", "valid_from", "valid_to")
    on_day = ((F.col("CustomerKey") == F.col("_customer"))
              & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("day")))
              & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
    return daily.join(held, on_day, "left").groupBy(F.date_format("day", "yyyyMM").alias("yyyymm"), "country").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def sales_by_country_as_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly web sales per country, by where customers lived when they ordered."""
    run = new_run_dir(spark, "customer_history")
    name = qualified(new_database(spark, "silver", run), "customer_history")
    write_table(customer_versions(T.read_table(spark, source_dir, T.DIM_CUSTOMER)), name, f"{run}/customer_history",
                comment="One row per version of a customer and the days it holds for")
    return sales_by_country(T.read_table(spark, source_dir, T.FACT_INTERNET), spark.table(name),
                            T.read_table(spark, source_dir, T.DIM_GEOGRAPHY))


# ---- privacy ------------------------------------------------------------------------------------

def token(value: Column, secret: str) -> Column:
    """A stable stand-in for an address: equal for spellings that differ in case or outer spaces."""
    return F.sha2(F.concat(F.lit(secret), F.lower(F.trim(value))), 256)


#: What is published, and how it is made from a customer's row and the secret.  Nothing else leaves the table.
CUSTOMER_PROTECTION: dict[str, Callable[[str], Column]] = {
    "CustomerKey": lambda secret: F.col("CustomerKey"),
    "email_token": lambda secret: token(F.col("EmailAddress"), secret),
    "birth_year": lambda secret: F.year("BirthDate"),
    "postal_area": lambda secret: F.substring("address.postal_code", 1, 2),
    "GeographyKey": lambda secret: F.col("GeographyKey"),
}


def protected(df: DataFrame, rules: Mapping[str, Callable[[str], Column]], secret: str) -> DataFrame:
    """Only the columns that have a rule, made by it."""
    return df.select(*[rule(secret).alias(name) for name, rule in rules.items()])


def customer_privacy_view(spark: SparkSession, source_dir: str, secret: str) -> DataFrame:
    """The current customers for analysts: countable and joinable, but not recognisable.

    ``secret`` goes in front of every address before hashing; keep it out of
    code, as whoever knows it can test guesses.
    """
    customers = T.read_table(spark, source_dir, T.DIM_CUSTOMER).filter(F.col("CustomerKey").isNotNull()).select(
        "CustomerKey", INGEST_TS, FILE_PATH, "EmailAddress", "BirthDate", "address", "GeographyKey")
    current = dedupe.latest_per_key(customers, ["CustomerKey"], order=(INGEST_TS, FILE_PATH, "EmailAddress"))
    return protected(current, CUSTOMER_PROTECTION, secret)


# Reference SQL (DuckDB dialect).
SALES_BY_COUNTRY_AS_ORDERED_SQL = """
WITH lines AS (
  SELECT row_number() OVER () AS line, CustomerKey, SalesAmount,
         CAST(try_strptime(lpad(CAST(OrderDateKey AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS day
  FROM fact_internet_sales
), choices AS (
  SELECT line, day, SalesAmount, GeographyKey, row_number() OVER (PARTITION BY line ORDER BY
         CAST(_ingest_ts AS DATE) <= day DESC,
         CASE WHEN CAST(_ingest_ts AS DATE) <= day THEN epoch_us(_ingest_ts) ELSE -epoch_us(_ingest_ts) END DESC,
         _ingest_file_path DESC, GeographyKey DESC NULLS LAST) AS place
  FROM lines LEFT JOIN dim_customer USING (CustomerKey) WHERE day IS NOT NULL
), countries AS (
  SELECT GeographyKey, EnglishCountryRegionName AS country FROM dim_geography
  QUALIFY row_number() OVER (PARTITION BY GeographyKey ORDER BY _ingest_ts DESC, _ingest_file_path DESC, country DESC NULLS LAST) = 1
)
SELECT strftime(day, '%Y%m') AS yyyymm, country, COUNT(*) AS lines, SUM(SalesAmount) AS revenue
FROM choices LEFT JOIN countries USING (GeographyKey) WHERE place = 1 GROUP BY ALL
"""
