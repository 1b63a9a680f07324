"""Monthly sales of both channels in one reporting currency.

Exchange rates land as small CSV files, each valid from the day it arrived.  A
sales line is converted at the rate valid on its order date, so published
months do not move when new rates come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import date_key_to_date, utc_date
from strata.operators.sizing import broadcast_if_small
from strata.sources.tables import FACT_INTERNET, FACT_RESELLER, LANDED_FILES, read_table

SALES_IN_ONE_CURRENCY_SQL = r"""
WITH lines AS (
  SELECT 'Internet' AS channel, CurrencyKey AS currency, SalesAmount AS amount, OrderDateKey AS k FROM fact_internet_sales
  UNION ALL SELECT 'Reseller', CurrencyKey, SalesAmount, OrderDateKey FROM fact_reseller_sales
), dated AS (SELECT *, CAST(try_strptime(lpad(CAST(k AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS day FROM lines
), records AS (
  SELECT path, landed_at, unnest(string_split(content, chr(10))[2:]) AS line FROM landed_files
  WHERE path NOT LIKE '%/%' AND path LIKE 'exchange\_rates\_%.csv' ESCAPE '\'
), rates AS (
  SELECT path, landed_at, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS valid,
         TRY_CAST(split_part(line, ',', 1) AS INT) AS currency, TRY_CAST(split_part(line, ',', 2) AS DECIMAL(12,6)) AS rate
  FROM records WHERE TRY_CAST(split_part(line, ',', 2) AS DECIMAL(12,6)) IS NOT NULL
), days AS (SELECT DISTINCT currency, day FROM dated WHERE day IS NOT NULL
), valid_rates AS (
  SELECT d.currency, d.day, first(r.rate ORDER BY r.valid <= d.day DESC, CASE WHEN r.valid <= d.day THEN -epoch_us(r.landed_at) ELSE epoch_us(r.landed_at) END, r.path DESC, r.rate DESC) AS rate
  FROM days d JOIN rates r ON r.currency = d.currency GROUP BY ALL
)
SELECT strftime(l.day, '%Y%m') AS yyyymm, channel, count(*) AS lines, count(*) FILTER (rate IS NULL OR amount IS NULL) AS unconverted_lines,
       CAST(sum(CAST(amount AS DECIMAL(25,2)) * rate) AS DECIMAL(38,8)) AS revenue
FROM dated l LEFT JOIN valid_rates v ON l.currency = v.currency AND l.day = v.day GROUP BY ALL
"""


def exchange_rates(files: DataFrame) -> DataFrame:
    """``(currency, valid_from, valid_until, rate)`` of landed rate files, without gaps or overlaps.

    The newest file of a day holds from that day to the next one with a file.
    Before the first file its rates hold too; of files that landed together, the
    one with the greatest path counts.
    """
    files = files.where(~F.col("path").contains("/") & F.col("path").startswith("exchange_rates_") & F.col("path").endswith(".csv"))
    lines = files.select("path", "landed_at", F.posexplode(F.split("content", "\r?\n")).alias("at", "line")).where("at > 0")
    record = F.from_csv("line", "currency int, rate decimal(12,6)").alias("r")
    rates = lines.select("path", "landed_at", utc_date(F.col("landed_at")).alias("valid_from"), record).where("r.rate IS NOT NULL AND r.currency IS NOT NULL")
    rates = rates.select(F.col("r.currency").alias("currency"), "valid_from", "landed_at", "path", F.col("r.rate").alias("rate"))
    daily = rates.groupBy("currency", "valid_from").agg(F.max(F.struct("landed_at", "path", "rate")).alias("newest"))
    until = F.lead("valid_from").over(Window.partitionBy("currency").orderBy("valid_from"))
    oldest = rates.groupBy("currency").agg(F.max(F.struct(-F.unix_micros("landed_at"), "path", "rate")).alias("oldest"), F.min("valid_from").alias("until"))
    return daily.select("currency", "valid_from", until.alias("valid_until"), F.col("newest.rate").alias("rate")).union(
        oldest.select("currency", F.lit(None).cast("date"), "until", "oldest.rate"))


def monthly_sales(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines, lines left unconverted and converted revenue per month and channel.

    Lines are summed by day and currency before they meet the rates; as a rate
    multiplies a sum as well as its parts, nothing is rounded.
    """
    days = lines.groupBy("channel", "CurrencyKey", "OrderDateKey").agg(
        F.count(F.lit(1)).alias("lines"), F.count("SalesAmount").alias("priced"), F.sum("SalesAmount").cast("decimal(25,2)").alias("amount"))
    days = days.withColumn("day", date_key_to_date(F.col("OrderDateKey")))
    valid = (F.col("CurrencyKey") == F.col("currency")) & (F.col("day") >= F.coalesce("valid_from", "day")) & (
        F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until")))
    priced = F.when(F.col("rate").isNotNull(), F.col("priced")).otherwise(0)
    return days.join(broadcast_if_small(rates), valid, "left").groupBy(F.date_format("day", "yyyyMM").alias("yyyymm"), "channel").agg(
        F.sum("lines").alias("lines"), F.sum(F.col("lines") - priced).alias("unconverted_lines"),
        F.sum(F.col("amount") * F.col("rate")).cast("decimal(38,8)").alias("revenue"))


def sales_in_one_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sales facts of a data folder, by the rate files that landed there."""
    facts = [read_table(spark, source_dir, t).select(F.lit(c).alias("channel"), "CurrencyKey", "OrderDateKey", "SalesAmount")
             for t, c in ((FACT_INTERNET, "Internet"), (FACT_RESELLER, "Reseller"))]
    return monthly_sales(facts[0].union(facts[1]), exchange_rates(read_table(spark, source_dir, LANDED_FILES)))
