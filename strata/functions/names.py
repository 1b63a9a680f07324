"""Table-name derivation from file paths.

A table name is cleaned the same way everywhere: lower-case, every run of
characters outside ``[a-z0-9_]`` becomes one ``_``, runs of ``_`` collapse and
both ends are trimmed.  Only ASCII letters and digits survive, so accented
letters become ``_``.  A name that cleans to nothing is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_table_name(raw: Column) -> Column:
    """Cleaned table name of a raw name; NULL when nothing is left."""
    lowered = F.lower(raw)
    replaced = F.regexp_replace(lowered, r"[^a-z0-9_]+", "_")
    collapsed = F.regexp_replace(replaced, r"_+", "_")
    trimmed = F.regexp_replace(collapsed, r"^_+|_+$", "")
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def file_name(relpath: Column) -> Column:
    """Last segment of a ``/``-separated path."""
    return F.element_at(F.split(relpath, "/"), -1)


def file_extension(name: Column) -> Column:
    """Text after the last dot of a file name, lower-cased; empty when there is no dot."""
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def file_stem(name: Column) -> Column:
    """File name without its last dot and extension."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def first_folder(relpath: Column) -> Column:
    """First segment of a relative path, NULL for files at the root."""
    parts = F.split(relpath, "/")
    return F.when(F.size(parts) > 1, parts.getItem(0))
