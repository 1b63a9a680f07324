"""Check both sales facts against declared expectations and set failing rows aside.

Rows that pass go to a silver table, all others to a quarantine table with the
names of the rules they fail.  The report is counted from these two tables,
so it always agrees with what was stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.expectations import FAILED_RULES, Expectation, with_failed_rules
from strata.operators.sinks import qualified, write_table
from strata.session import new_database, new_run_dir
from strata.sources import tables as T

ANY_RULE = "any"

LINE_EXPECTATIONS = (
    Expectation("key_complete", "SalesOrderNumber IS NOT NULL AND SalesOrderLineNumber IS NOT NULL"),
    Expectation("quantity_set", "OrderQuantity <> 0"),
    Expectation("not_shipped_early", "ShipDateKey >= OrderDateKey"),
    # In decimals, as a difference of exactly one cent is still fine.
    Expectation("amount_consistent", """abs(SalesAmount - CAST(OrderQuantity AS DECIMAL(10, 0)) * UnitPrice
                                            * (1 - TRY_CAST(UnitPriceDiscountPct AS DECIMAL(7, 6)))) <= 0.01"""),
)
SALES_EXPECTATIONS = {
    T.FACT_INTERNET: (*LINE_EXPECTATIONS, Expectation("not_rescued", "_rescued_data IS NULL")),
    T.FACT_RESELLER: LINE_EXPECTATIONS,
}


def split_by_expectations(df: DataFrame, expectations: Sequence[Expectation], database: str, location: str,
                          table: str) -> tuple[DataFrame, DataFrame]:
    """Store each row in ``table`` or in ``table_quarantine``; returns both as read back."""
    checked = with_failed_rules(df, expectations)
    clean = F.size(FAILED_RULES) == 0
    passed, quarantined = qualified(database, table), qualified(database, f"{table}_quarantine")
    write_table(checked.filter(clean).drop(FAILED_RULES), passed, f"{location}/{table}")
    write_table(checked.filter(~clean), quarantined, f"{location}/{table}_quarantine")
    return df.sparkSession.table(passed), df.sparkSession.table(quarantined)


def failures_per_rule(passed: DataFrame, quarantined: DataFrame, expectations: Sequence[Expectation],
                      table: str) -> DataFrame:
    """One row per rule, and one for ``any``: all rows of the table, and those that fail."""
    sizes = passed.select(F.lit(None).cast("array<string>").alias(FAILED_RULES)).unionAll(quarantined.select(FAILED_RULES))
    fails = [F.count_if(F.array_contains(FAILED_RULES, e.rule)).alias(e.rule) for e in expectations]
    counts = sizes.agg(F.count(F.lit(1)).alias("rows"), *fails, F.count(FAILED_RULES).alias(ANY_RULE))
    per_rule = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed_rows"))
                         for r in (*(e.rule for e in expectations), ANY_RULE)])
    return counts.select(F.lit(table).alias("table_name"), "rows", F.inline(per_rule)).select(
        "table_name", "rule", "rows", "failed_rows")


def silver_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of both sales facts per rule."""
    run = new_run_dir(spark, "expectations")
    database = new_database(spark, "silver", run)
    reports = []
    for table, expectations in SALES_EXPECTATIONS.items():
        parts = split_by_expectations(T.read_table(spark, source_dir, table), expectations, database, run, table)
        reports.append(failures_per_rule(*parts, expectations, table))
    return reduce(DataFrame.unionAll, reports)


# Reference SQL (DuckDB dialect) for the report.
_RULES_SQL = {
    "key_complete": "SalesOrderNumber IS NULL OR SalesOrderLineNumber IS NULL",
    "quantity_set": "OrderQuantity IS NULL OR OrderQuantity = 0",
    "not_shipped_early": "ShipDateKey IS NULL OR OrderDateKey IS NULL OR ShipDateKey < OrderDateKey",
    "amount_consistent": "COALESCE(ABS(SalesAmount - OrderQuantity::DECIMAL(10, 0) * UnitPrice * (1 - UnitPriceDiscountPct::DECIMAL(7, 6))) > 0.01, TRUE)",
    "not_rescued": "_rescued_data IS NOT NULL",
}


def _failures_sql(table: str, rules: Sequence[str]) -> str:
    conditions = {r: _RULES_SQL[r] for r in rules}
    conditions[ANY_RULE] = " OR ".join(f"({c})" for c in conditions.values())
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{r}' AS rule, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c}) AS failed_rows FROM {table}"
        for r, c in conditions.items())


SILVER_EXPECTATIONS_SQL = "\nUNION ALL\n".join([
    _failures_sql(T.FACT_INTERNET, list(_RULES_SQL)),
    _failures_sql(T.FACT_RESELLER, [r for r in _RULES_SQL if r != "not_rescued"]),
])
