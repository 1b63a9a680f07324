"""Quality expectations: named conditions that every row of a table should meet.

An expectation is declared as SQL text, apart from the job that checks it.  A
condition that NULLs leave undecided counts as failed, so a row passes only if
everything expected of it is known to hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILED_RULES = "_failed_rules"


class Expectation(NamedTuple):
    rule: str
    holds: str


def with_failed_rules(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """``df`` with the names of all rules that a row fails, in their declared order."""
    failed = [F.when(~F.coalesce(F.expr(e.holds), F.lit(False)), F.lit(e.rule)) for e in expectations]
    return df.withColumn(FAILED_RULES, F.array_compact(F.array(*failed)))
