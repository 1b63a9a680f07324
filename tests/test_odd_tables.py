"""The SQL-checked queries on the small odd copy of the tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from strata.plans import customers, gold, maintenance, reports
from tests.oracle import assert_same_rows

CASES = [
    (gold.gold_monthly_top10, gold.GOLD_MONTHLY_TOP10_SQL),
    (gold.monthly_revenue_units, gold.MONTHLY_REVENUE_UNITS_SQL),
    (gold.monthly_orders, gold.MONTHLY_ORDERS_SQL),
    (gold.monthly_gross_margin, gold.MONTHLY_GROSS_MARGIN_SQL),
    (gold.monthly_avg_order_value, gold.MONTHLY_AVG_ORDER_VALUE_SQL),
    (reports.candidate_key_detection, reports.CANDIDATE_KEY_DETECTION_SQL),
    (reports.dimension_miss_report, reports.DIMENSION_MISS_REPORT_SQL),
    (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    (reports.drop_all_null_rows, reports.DROP_ALL_NULL_ROWS_SQL),
    (reports.drop_null_keys, reports.DROP_NULL_KEYS_SQL),
    (reports.drop_exact_duplicates, reports.DROP_EXACT_DUPLICATES_SQL),
    (reports.dedupe_by_key_latest, reports.DEDUPE_BY_KEY_LATEST_SQL),
    (reports.dedupe_by_hash, reports.DEDUPE_BY_HASH_SQL),
    (reports.record_hash, reports.RECORD_HASH_SQL),
    (customers.customer_ltv, customers.CUSTOMER_LTV_SQL),
    (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    (customers.product_hierarchy_flatten, customers.PRODUCT_HIERARCHY_FLATTEN_SQL),
    (customers.table_changes, customers.TABLE_CHANGES_SQL),
    (maintenance.silver_incremental_upsert, maintenance.SILVER_INCREMENTAL_UPSERT_SQL),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables in TEST_DATA_DIR")
    return path


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_matches_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
