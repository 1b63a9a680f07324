"""The bronze record hash.

``_input_record_hash`` is the SHA-1 (40 lower-case hex characters) of the
row's payload rendered as JSON.  Only payload columns (and, for CSV loads, the
rescued raw text) take part, sorted by name so column order does not matter,
so a record loaded again at another time or from another file gets the same
hash.  Timestamps are rendered in UTC with microseconds, so two rows one
microsecond apart stay different, and NULL fields are left out of the JSON,
which makes NULL equal to NULL.  Numbers are rendered alike in every type, so
a record keeps its hash when its column widens: 5 is ``5`` as a whole number,
a fraction or text, and both zeros of a fraction are ``0``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import col

HASH_COLUMN = "_input_record_hash"

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


_WHOLE_BELOW = 9e18


def canonical(value: Column, kind: T.DataType) -> Column:
    """``value`` with its numbers, nested ones too, as text that does not depend on their type."""
    if isinstance(kind, T.FloatType | T.DoubleType):
        value = value.cast("double")
        whole = (value % 1 == 0) & (F.abs(value) < _WHOLE_BELOW)
        return F.when(whole, value.cast("bigint").cast("string")).otherwise(value.cast("string"))
    if isinstance(kind, T.DecimalType):
        near = value.cast("double")
        text = F.when(near.try_cast(kind) == value, near.cast("string")).otherwise(F.regexp_replace(value.cast("string"), "0+$", ""))
        return F.when(value % 1 == 0, value.cast("decimal(38,0)").cast("string")).otherwise(text)
    if isinstance(kind, T.IntegralType | T.BooleanType):
        return value.cast("string")
    if isinstance(kind, T.StructType) and kind.fields:
        return F.when(value.isNotNull(), F.struct(*[canonical(value.getField(f.name), f.dataType).alias(f.name) for f in sorted(kind.fields, key=lambda f: f.name)]))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: canonical(x, kind.elementType))
    return value


def record_hash(schema: T.StructType, columns: Iterable[str]) -> Column:
    """SHA-1 of the named columns of a table with this schema, taken in name order, as canonical JSON."""
    names = sorted(set(columns))
    if not names:
        return F.sha1(F.lit("{}"))
    return F.sha1(F.to_json(F.struct(*[canonical(col(n), schema[n].dataType).alias(n) for n in names]), _JSON_OPTIONS))
