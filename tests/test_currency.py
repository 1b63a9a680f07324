"""Sales in one currency against reference SQL, and rates of files that land on one day."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest

from strata.plans import currency
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_sales_match_sql(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(currency.sales_in_one_currency(spark, source), source, currency.SALES_IN_ONE_CURRENCY_SQL)


def test_rates_by_arrival(spark):
    at = lambda day, hour: datetime.datetime(2024, 1, day, hour)
    files = [("exchange_rates_a.csv", "CurrencyKey,Rate\n1,2.0\n2,9\n", at(5, 1)), ("exchange_rates_b.csv", "CurrencyKey,Rate\r\n1,3.0\r\n", at(5, 2)),
             ("exchange_rates_c.csv", "CurrencyKey,Rate\n1,4.0\nx,y\n", at(9, 1)), ("old/exchange_rates_d.csv", "CurrencyKey,Rate\n1,7\n", at(9, 2))]
    rates = currency.exchange_rates(spark.createDataFrame(files, "path string, content string, landed_at timestamp"))
    lines = [(1, 20240101), (1, 20240105), (1, 20240108), (1, 20240109), (3, 20240105), (1, 20249999), (None, None)]
    frame = spark.createDataFrame([("c", c, d, Decimal("1.10")) for c, d in lines], "channel string, CurrencyKey int, OrderDateKey int, SalesAmount decimal(18,2)")
    found = {r["yyyymm"]: tuple(r)[2:] for r in currency.monthly_sales(frame, rates).collect()}
    assert found == {"202401": (5, 1, Decimal("1.10") * (2 + 3 + 3 + 4)), None: (2, 2, None)}
