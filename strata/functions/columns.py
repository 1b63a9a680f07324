"""Small helpers for naming columns safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column by its exact name, even when it holds dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def quote(name: str) -> str:
    """The backtick-quoted form of a name for SQL text."""
    return "`" + name.replace("`", "``") + "`"
