"""Reports, customer views and maintenance jobs against their reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import customers, maintenance, reports
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (reports.candidate_key_detection, reports.CANDIDATE_KEY_DETECTION_SQL),
    (reports.dimension_miss_report, reports.DIMENSION_MISS_REPORT_SQL),
    (reports.ingest_date_counts, reports.INGEST_DATE_COUNTS_SQL),
    (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    (reports.drop_all_null_rows, reports.DROP_ALL_NULL_ROWS_SQL),
    (reports.drop_null_keys, reports.DROP_NULL_KEYS_SQL),
    (reports.drop_exact_duplicates, reports.DROP_EXACT_DUPLICATES_SQL),
    (reports.drop_metadata_columns, reports.DROP_METADATA_COLUMNS_SQL),
    (reports.dedupe_by_key_latest, reports.DEDUPE_BY_KEY_LATEST_SQL),
    (reports.dedupe_by_hash, reports.DEDUPE_BY_HASH_SQL),
    (reports.record_hash, reports.RECORD_HASH_SQL),
    (reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    (reports.resend_fix_report, reports.RESEND_FIX_REPORT_SQL),
    (customers.customer_ltv, customers.CUSTOMER_LTV_SQL),
    (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    (customers.product_hierarchy_flatten, customers.PRODUCT_HIERARCHY_FLATTEN_SQL),
    (customers.table_changes, customers.TABLE_CHANGES_SQL),
    (maintenance.silver_incremental_upsert, maintenance.SILVER_INCREMENTAL_UPSERT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, query, sql):
    assert_same_rows(query(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("query,sql", [(maintenance.partitioned_write, maintenance.PARTITIONED_WRITE_SQL),
                                       (maintenance.load_verification, maintenance.LOAD_VERIFICATION_SQL)])
def test_writes_match_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), small_dir, sql)


def test_approximate_customers_within_five_percent(spark, medium_dir):
    exact = dict(duckdb_rows(medium_dir, customers.CUSTOMER_COUNT_EXACT_SQL))
    approx = {r["yyyymm"]: r["customers_approx"] for r in customers.customer_count_approx(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_approximate_orders_within_five_percent(spark, medium_dir):
    from strata.plans.gold import SALES_BASE_SQL

    sql = f"""SELECT yyyymm, channel, COUNT(DISTINCT SalesOrderNumber) FROM ({SALES_BASE_SQL}) GROUP BY ALL"""
    exact = {(a, b): n for a, b, n in duckdb_rows(medium_dir, sql)}
    got = {(r["yyyymm"], r["channel"]): r["orders_approx"]
           for r in customers.monthly_orders_approx(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_compaction_keeps_rows_and_caps_files(spark, small_dir):
    row = maintenance.compact_and_cluster(spark, small_dir).collect()[0]
    assert row["rows_in"] == row["rows_out"] and row["same_rows"]
    assert row["max_files_per_partition"] <= 4


def test_idempotent_append(spark, small_dir):
    rows = {r["batch"]: r for r in maintenance.idempotent_append(spark, small_dir).collect()}
    distinct = duckdb_rows(
        small_dir, f"SELECT COUNT(*) FROM (SELECT DISTINCT {reports.INTERNET_PAYLOAD_SQL} FROM fact_internet_sales)"
    )[0][0]
    assert rows[2]["table_rows"] == distinct
    assert rows[3]["rows_added"] == 0 and rows[3]["table_rows"] == distinct
    assert rows[1]["rows_added"] + rows[2]["rows_added"] == distinct


def test_table_row_counts_fail_on_missing(spark, scratch):
    with pytest.raises(Exception):
        reports.table_row_counts(spark, scratch).collect()
