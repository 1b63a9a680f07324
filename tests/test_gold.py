"""Gold queries against their reference SQL, plus the published table's layout."""

from __future__ import annotations

import duckdb
import pytest
from strata.plans import gold
from tests.oracle import assert_same_rows
from tests.plans import assert_no_python, formatted_plan

CASES = [
    (gold.monthly_revenue_units, gold.MONTHLY_REVENUE_UNITS_SQL),
    (gold.monthly_orders, gold.MONTHLY_ORDERS_SQL),
    (gold.monthly_gross_margin, gold.MONTHLY_GROSS_MARGIN_SQL),
    (gold.monthly_avg_order_value, gold.MONTHLY_AVG_ORDER_VALUE_SQL),
    (gold.gold_monthly_top10, gold.GOLD_MONTHLY_TOP10_SQL),
    (gold.sales_base_union, gold.SALES_BASE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, medium_dir, query, sql):
    assert_same_rows(query(spark, medium_dir), medium_dir, sql)


def test_gold_plan_prunes_and_broadcasts(spark, small_dir):
    df = gold.monthly_revenue_units(spark, small_dir)
    text = formatted_plan(df)
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<ProductKey:bigint,OrderDateKey:int,OrderQuantity:int,SalesAmount:decimal(18,2)>" in text
    assert_no_python(df)


def test_prebuilt_sales_base_is_used(spark, small_dir, scratch):
    from strata.operators.sinks import qualified, write_table
    from strata.session import new_database

    db = new_database(spark, "silver", scratch)
    base = gold.snowflake_sales_base(spark, small_dir).limit(5)
    write_table(base, qualified(db, "SALES_BASE"), f"{scratch}/sales_base")
    picked = gold.pick_sales_base(spark, db, lambda: None)
    assert picked.count() == 5


def test_customer_summary_of_a_few_lines(spark, scratch):
    rows = [(7, "A", 20240105, 2, 10.0, 4.0), (7, "A", 20240105, 1, 5.5, None), (7, "B", 20240301, -1, -5.5, 2.0), (None, "C", None, None, None, None)]
    lines = spark.createDataFrame(rows, "CustomerKey long, SalesOrderNumber string, OrderDateKey int, OrderQuantity int, SalesAmount double, TotalProductCost double")
    lines.selectExpr("* except (SalesAmount, TotalProductCost)", "cast(SalesAmount as decimal(18,2)) SalesAmount", "cast(TotalProductCost as decimal(18,4)) TotalProductCost").write.parquet(f"{scratch}/fact_internet_sales.parquet")
    found = [tuple(None if v is None else float(v) for v in r) for r in gold.customer_sales_summary(spark, scratch).collect()]
    assert sorted(found, key=str) == sorted([(7.0, 10.0, 2.0, 2.0, 6.0, 20240105.0, 20240301.0), (None, None, None, 1.0, None, None, None)], key=str)
