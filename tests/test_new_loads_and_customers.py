"""Quality checks, customer history, baskets and the gold refresh, against SQL and small worked cases."""

from __future__ import annotations

import datetime
import hashlib
import os

import pytest

from strata.operators.sinks import qualified
from strata.plans import baskets, customer_history, gold, gold_refresh, sales_quality
from strata.session import new_database
from tests.oracle import assert_same_rows

CASES = [
    (sales_quality.silver_expectations, sales_quality.SILVER_EXPECTATIONS_SQL),
    (customer_history.sales_by_country_as_ordered, customer_history.SALES_BY_COUNTRY_AS_ORDERED_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (gold_refresh.gold_incremental_refresh, gold_refresh.GOLD_INCREMENTAL_REFRESH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, query, sql):
    assert_same_rows(query(spark, medium_dir), medium_dir, sql)


def day(d: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2024, 1, d, hour, tzinfo=datetime.timezone.utc)


def test_versions_cover_every_day_once(spark):
    rows = [(1, 10, day(2, 8), "a"), (1, 11, day(2, 9), "a"), (1, 12, day(5), "a"), (1, 13, day(5), "b"), (None, 1, day(1), "a")]
    df = spark.createDataFrame(rows, "CustomerKey long, GeographyKey int, _ingest_ts timestamp, _ingest_file_path string")
    second, fifth = day(2).date(), day(5).date()
    got = {tuple(r) for r in customer_history.customer_versions(df).collect()}
    assert got == {(1, 10, None, second), (1, 11, second, fifth), (1, 13, fifth, None)}


def test_privacy_view_shows_no_personal_data(spark, scratch):
    # People and addresses are made up for the test.
    rows = [
        (1, day(1), "a", "old@example.com", datetime.date(1980, 5, 6), ("1 Old Rd", "98001"), 7, "Ann"),
        (1, day(2), "a", "  New@Example.com ", datetime.date(1980, 5, 7), ("2 New Rd", "98002"), 8, "Ann"),
        (2, day(1), "a", None, None, None, None, "Bob"),
        (None, day(1), "a", "x@example.com", None, None, 1, "Eve"),
    ]
    spark.createDataFrame(rows, """CustomerKey long, _ingest_ts timestamp, _ingest_file_path string, EmailAddress string,
        BirthDate date, address struct<line1: string, postal_code: string>, GeographyKey int, FirstName string""").write.parquet(
        os.path.join(scratch, "dim_customer.parquet"))
    view = customer_history.customer_privacy_view(spark, scratch, "pepper:")
    assert view.columns == ["CustomerKey", "email_token", "birth_year", "postal_area", "GeographyKey"]
    token = hashlib.sha256(b"pepper:new@example.com").hexdigest()
    assert {tuple(r) for r in view.collect()} == {(1, token, 1980, "98", 8), (2, None, None, None, None)}


def test_refresh_rewrites_touched_months_only(spark, scratch):
    schema = """yyyymm string, channel string, product_category string, product_subcategory string,
        SalesAmount decimal(18,2), OrderQuantity int, SalesOrderNumber string, TotalProductCost decimal(18,4)"""
    line = lambda month, amount, order: (month, "Internet", "Bikes", None, amount, 1, order, None)
    from decimal import Decimal as D

    old = spark.createDataFrame([line("202401", D(5), "a"), line("202402", D(7), "b"), line(None, D(1), "c")], schema)
    new = spark.createDataFrame([line("202402", D(3), "b"), line("202403", D(2), "d"), line(None, D(1), "c")], schema)
    database = new_database(spark, "gold", scratch)
    gold.publish_gold(spark, old, database, scratch)
    name, location = qualified(database, gold.GOLD_TABLE), f"{scratch}/{gold.GOLD_TABLE}"
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(location) for f in names if f.endswith(".parquet")}
    first = files()
    changes = gold_refresh.refresh_gold(spark, name, location, old.union(new), new, f"{scratch}/one").collect()
    assert {tuple(r) for r in changes} == {
        ("Internet", "202402", D(7), D(10), 1, 2), ("Internet", "202403", None, D(2), None, 1), ("Internet", None, D(1), D(2), 1, 2)}
    second = files()
    assert {f for f in first if "yyyymm=202401" in f} == {f for f in second if "yyyymm=202401" in f}
    assert {(r["yyyymm"], r["revenue"], r["orders"]) for r in spark.table(name).collect()} == {
        ("202401", D(5), 1), ("202402", D(10), 1), ("202403", D(2), 1), (None, D(2), 1)}
    assert gold_refresh.refresh_gold(spark, name, location, old.union(new), new.limit(0), f"{scratch}/two").count() == 0
    assert files() == second
