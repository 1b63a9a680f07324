"""Analytics and the bounded stream de-duplication against DuckDB and invariants."""

from __future__ import annotations

from strata.plans import analytics
from strata.streaming import watermark_dedupe
from tests.oracle import assert_same_rows, duckdb_rows


PROMOTION_LIFT_SQL = """
WITH l AS (
  SELECT 'Internet' AS channel, CAST(OrderDateKey // 100 AS VARCHAR) AS order_month,
         CASE WHEN PromotionKey IS NOT NULL THEN PromotionKey <> 1 ELSE COALESCE(UnitPriceDiscountPct, 0) > 0 END AS p,
         SalesAmount FROM fact_internet_sales
  UNION ALL
  SELECT 'Reseller', CAST(OrderDateKey // 100 AS VARCHAR),
         CASE WHEN PromotionKey IS NOT NULL THEN PromotionKey <> 1 ELSE COALESCE(UnitPriceDiscountPct, 0) > 0 END,
         SalesAmount FROM fact_reseller_sales
)
SELECT channel, order_month,
       COUNT(*) FILTER (WHERE NOT p) AS baseline_lines, SUM(SalesAmount) FILTER (WHERE NOT p) AS baseline_revenue,
       COUNT(*) FILTER (WHERE p) AS promoted_lines, SUM(SalesAmount) FILTER (WHERE p) AS promoted_revenue
FROM l GROUP BY ALL
"""


def test_promotion_lift_counts(spark, medium_dir):
    df = analytics.promotion_lift(spark, medium_dir).select(
        "channel", "order_month", "baseline_lines", "baseline_revenue", "promoted_lines", "promoted_revenue")
    assert_same_rows(df, medium_dir, PROMOTION_LIFT_SQL)


def test_rfm_scores_are_quintiles(spark, medium_dir):
    rows = analytics.customer_rfm_scores(spark, medium_dir).collect()
    assert rows and all(1 <= r[s] <= 5 for r in rows for s in ("r_score", "f_score", "m_score"))
    # Higher revenue never scores lower on the monetary scale.
    ordered = sorted(rows, key=lambda r: r["revenue"])
    assert all(a["m_score"] <= b["m_score"] for a, b in zip(ordered, ordered[1:]))
    buyers = duckdb_rows(medium_dir, """SELECT COUNT(DISTINCT CustomerKey) FROM fact_internet_sales
        WHERE CustomerKey IS NOT NULL AND SalesOrderNumber IS NOT NULL AND OrderDateKey IS NOT NULL
          AND OrderDateKey < 20990000""")[0][0]
    assert len(rows) == buyers


def test_churn_flags_follow_the_rule(spark, medium_dir):
    for r in analytics.churn_signals(spark, medium_dir).collect():
        limit = 2 * r["avg_days_between_orders"] if r["avg_days_between_orders"] is not None else 365
        assert r["churn_risk"] == (r["days_since_last_order"] > limit)


def test_bounded_dedupe_in_one_batch_is_exact(spark, small_dir):
    from tests.oracle import duckdb_rows as rows_of
    from strata.plans.reports import INTERNET_PAYLOAD_SQL

    out = watermark_dedupe.stream_dedupe_within_watermark(spark, small_dir).collect()[0]
    distinct = rows_of(small_dir, f"SELECT COUNT(*) FROM (SELECT DISTINCT {INTERNET_PAYLOAD_SQL}, _rescued_data "
                                  f"FROM fact_internet_sales)")[0][0]
    assert out["rows_kept"] == distinct
