"""Customer and promotion analytics over the web-shop and reseller facts.

Scores that rank customers against each other use quantile boundaries from
``percentile_approx`` (a distributed sketch) instead of a global window, so
no single task ever sorts the whole customer set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.bronze_columns import FILE_PATH, INGEST_TS
from strata.functions.dates import date_key_month, date_key_to_date
from strata.operators import dedupe
from strata.operators.sales import INTERNET, RESELLER
from strata.plans.customers import web_purchases
from strata.sources import tables as T

NO_PROMOTION_KEY = 1


def reference_date(internet: DataFrame):
    """The day after the latest load of the fact: no real order can be later than that."""
    return internet.agg(F.date_add(F.max("p_ingest_date"), 1)).collect()[0][0]


def customer_activity(internet: DataFrame, as_of) -> DataFrame:
    """Per web customer: first and last order date, distinct orders and revenue up to ``as_of``.

    Order date keys after the reference date (placeholder keys such as the
    end of the century) cannot be real purchases and are left out.
    """
    p = web_purchases(internet).withColumn("order_date", date_key_to_date(F.col("OrderDateKey")))
    p = p.filter(F.col("order_date") < F.lit(as_of))
    return p.groupBy("CustomerKey").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("SalesOrderNumber").alias("orders"),
        F.sum("SalesAmount").alias("revenue"),
    )


def _score(column: str, bounds: list, higher_is_better: bool, buckets: int = 5):
    """1..buckets by how many quantile boundaries the value exceeds (5 is best)."""
    above = F.lit(0)
    for b in bounds or []:
        above = above + F.when(F.col(column) > F.lit(b), 1).otherwise(0)
    raw = above + 1
    return (raw if higher_is_better else F.lit(buckets + 1) - raw).cast("int")


def customer_rfm_scores(spark: SparkSession, source_dir: str, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores (1 weakest .. 5 strongest) per web customer.

    One distributed pass finds the reference date (day after the latest
    order) and the quintile boundaries of the three measures; the scores are
    then plain column expressions.
    """
    internet = T.read_table(spark, source_dir, T.FACT_INTERNET)
    as_of_value = reference_date(internet)
    act = customer_activity(internet, as_of_value)
    probs = [i / buckets for i in range(1, buckets)]
    stats = act.agg(
        F.lit(as_of_value).alias("as_of"),
        F.percentile_approx(F.col("last_order_date").cast("timestamp").cast("long"), probs, 10000).alias("qr"),
        F.percentile_approx("orders", probs, 10000).alias("qf"),
        F.percentile_approx(F.col("revenue").cast("double"), probs, 10000).alias("qm"),
    ).collect()[0]
    if stats["as_of"] is None:
        return act.select("CustomerKey").limit(0)
    as_of = F.lit(stats["as_of"])
    recent = F.col("last_order_date").cast("timestamp").cast("long")
    scored = act.select(
        "CustomerKey",
        as_of.alias("as_of"),
        F.datediff(as_of, "last_order_date").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue"),
        recent.alias("_recent"),
        F.col("revenue").cast("double").alias("_monetary"),
    )
    scored = scored.select(
        "CustomerKey", "as_of", "recency_days", "frequency", "revenue",
        _score("_recent", stats["qr"], True, buckets).alias("r_score"),
        _score("frequency", stats["qf"], True, buckets).alias("f_score"),
        _score("_monetary", stats["qm"], True, buckets).alias("m_score"),
    )
    return scored.withColumn("rfm_segment", F.concat_ws("", "r_score", "f_score", "m_score"))


def churn_signals(spark: SparkSession, source_dir: str, overdue_factor: float = 2.0,
                  single_order_days: int = 365) -> DataFrame:
    """Web customers whose silence is long against their own rhythm of ordering.

    A repeat customer is at risk when the days since the last order exceed
    ``overdue_factor`` times their average days between orders; a one-order
    customer when it exceeds ``single_order_days``.  The customer's current
    record (newest load) tells whether they are still on file.
    """
    internet = T.read_table(spark, source_dir, T.FACT_INTERNET)
    as_of_value = reference_date(internet)
    act = customer_activity(internet, as_of_value)
    act = act.withColumn("as_of", F.lit(as_of_value).cast("date"))
    gap = F.when(F.col("orders") > 1,
                 F.datediff("last_order_date", "first_order_date").cast("double") / (F.col("orders") - 1))
    since = F.datediff("as_of", "last_order_date")
    limit = F.coalesce(gap * overdue_factor, F.lit(float(single_order_days)))
    customers = dedupe.latest_per_key(
        T.read_table(spark, source_dir, T.DIM_CUSTOMER).filter(F.col("CustomerKey").isNotNull())
        .select("CustomerKey", INGEST_TS, FILE_PATH, "EmailAddress"),
        ["CustomerKey"],
    ).select("CustomerKey", F.lit(True).alias("on_file"), "EmailAddress")
    out = act.select(
        "CustomerKey", "as_of", "first_order_date", "last_order_date", "orders",
        gap.alias("avg_days_between_orders"), since.alias("days_since_last_order"),
        (since > limit).alias("churn_risk"),
    )
    return out.join(customers, "CustomerKey", "left").select(
        *out.columns, F.coalesce(F.col("on_file"), F.lit(False)).alias("customer_on_file")
    )


def promotion_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order line with and without a promotion, per channel and order month.

    Lines with ``PromotionKey`` 1 ("no promotion") are the baseline; other keys
    are promoted; lines without a key are classed by their discount.  Lift is
    promoted revenue per line over baseline revenue per line, minus one.
    """
    frames = []
    for name, channel in ((T.FACT_INTERNET, INTERNET), (T.FACT_RESELLER, RESELLER)):
        df = T.read_table(spark, source_dir, name)
        promoted = F.when(F.col("PromotionKey").isNotNull(), F.col("PromotionKey") != NO_PROMOTION_KEY).otherwise(
            F.coalesce(F.col("UnitPriceDiscountPct"), F.lit(0.0)) > 0)
        frames.append(df.select(
            F.lit(channel).alias("channel"),
            date_key_month(F.col("OrderDateKey")).alias("order_month"),
            promoted.alias("promoted"),
            F.col("SalesAmount"),
        ))
    lines = frames[0].unionByName(frames[1])
    agg = lines.groupBy("channel", "order_month").agg(
        F.count(F.when(~F.col("promoted"), F.lit(1))).alias("baseline_lines"),
        F.sum(F.when(~F.col("promoted"), F.col("SalesAmount"))).alias("baseline_revenue"),
        F.count(F.when(F.col("promoted"), F.lit(1))).alias("promoted_lines"),
        F.sum(F.when(F.col("promoted"), F.col("SalesAmount"))).alias("promoted_revenue"),
    )
    base_avg = F.col("baseline_revenue").cast("double") / F.col("baseline_lines")
    promo_avg = F.col("promoted_revenue").cast("double") / F.col("promoted_lines")
    return agg.select(
        "*",
        F.when(F.col("baseline_lines") > 0, base_avg).alias("baseline_revenue_per_line"),
        F.when(F.col("promoted_lines") > 0, promo_avg).alias("promoted_revenue_per_line"),
        F.when((F.col("baseline_lines") > 0) & (F.col("promoted_lines") > 0) & (base_avg != 0),
               promo_avg / base_avg - 1).alias("lift"),
    )
