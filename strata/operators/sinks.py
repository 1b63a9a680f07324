"""Table sinks: Parquet tables at explicit locations, registered in the catalog.

Tables are external Parquet tables so their data outlives the session and can
be re-registered from their location.  Writes are shaped first: rows are
rebalanced on the partition columns (AQE splits a hot partition across
several tasks) so each partition gets few, well-filled files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import col, quote
from strata.functions.hashing import canonical


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _shaped(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    if partition_by:
        return df.hint("rebalance", *[col(c) for c in partition_by])
    return df


def write_table(
    df: DataFrame,
    name: str,
    location: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` as Parquet table ``name`` stored at ``location``.

    ``mode`` is ``overwrite`` (replace rows and schema) or ``append`` (create
    when absent).  Comment and properties are set again after every write,
    because replacing a table drops them.
    """
    spark = df.sparkSession
    writer = _shaped(df, partition_by).write.format("parquet").mode(mode).option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    set_table_metadata(spark, name, comment, properties)


def create_table_at(spark: SparkSession, name: str, schema: T.StructType, location: str, partition_by: Sequence[str], comment: str, properties: Mapping[str, str]) -> None:
    """Enter the Parquet files below ``location`` in the catalog as a table; its partitions are still to be added."""
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    given = ", ".join(f"'{_escape(k)}' = '{_escape(v)}'" for k, v in properties.items())
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(map(quote, partition_by))}) "
              f"COMMENT '{_escape(comment)}' TBLPROPERTIES ({given}) LOCATION '{_escape(location)}'")


def set_table_metadata(
    spark: SparkSession,
    name: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    props = dict(properties or {})
    if comment is not None:
        props["comment"] = comment
    if props:
        body = ", ".join(f"'{k}' = '{_escape(v)}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({body})")


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


_WHOLE = (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType())
#: Types that whole numbers and fractions can share, the later ones for values that the earlier ones would change.
_SHARED = (T.DoubleType(), T.DecimalType(38, 18), T.StringType())


def wider_type(a: T.DataType, b: T.DataType, shared: T.DataType = _SHARED[0]) -> T.DataType:
    """The narrowest type for values of both: numbers before text, structs and arrays by their parts.

    ``shared`` is the type of whole numbers together with fractions.
    """
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        other = {f.name: f.dataType for f in b.fields}
        fields = [T.StructField(f.name, wider_type(f.dataType, other.get(f.name, f.dataType), shared)) for f in a.fields]
        return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in b.fields if f.name not in a.names])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(wider_type(a.elementType, b.elementType, shared))
    if a in _WHOLE and b in _WHOLE:
        return max(a, b, key=_WHOLE.index)
    if isinstance(a, T.FractionalType | T.IntegralType) and isinstance(b, T.FractionalType | T.IntegralType):
        sizes = [(t.precision - t.scale, t.scale) if isinstance(t, T.DecimalType) else (19, 0) for t in (a, b) if isinstance(t, T.DecimalType) or t in _WHOLE]
        whole, scale = (max(x) for x in zip(*sizes)) if sizes else (0, 0)
        return T.DecimalType(whole + scale, scale) if len(sizes) == 2 and whole + scale <= 38 else shared
    return T.TimestampType() if {type(a), type(b)} == {T.DateType, T.TimestampType} else T.StringType()


def common_type(name: str, *frames: DataFrame) -> T.DataType:
    """The narrowest type in which column ``name`` of all frames keeps every value, whole numbers above 2 ** 53 included."""

    def kept(df: DataFrame, wide: T.DataType) -> bool:
        kind = df.schema[name].dataType
        text = lambda value, t: F.to_json(F.struct(canonical(value, t).alias("v")))
        return kind == wide or df.where(~text(col(name), kind).eqNullSafe(text(as_type(col(name), kind, wide), wide))).isEmpty()

    kinds = [df.schema[name].dataType for df in frames]
    for shared in _SHARED:
        wide = reduce(lambda a, b: wider_type(a, b, shared), kinds)
        # Only the step from whole numbers to fractions can change a value.
        if all(k == wide for k in kinds) or not re.search("double|decimal", wide.simpleString()) or all(kept(df, wide) for df in frames):
            break
    return wide


def as_type(value: Column, old: T.DataType, new: T.DataType) -> Column:
    """``value`` of type ``old`` in the wider type ``new``; fields it lacks are NULL.

    A whole number that became a fraction on the way is text like ``17`` again.
    """
    if old == new:
        return value
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        held = {f.name: f.dataType for f in old.fields}
        parts = [(as_type(value.getField(f.name), held[f.name], f.dataType) if f.name in held else F.lit(None).cast(f.dataType)).alias(f.name) for f in new.fields]
        return F.when(value.isNotNull(), F.struct(*parts))
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return F.transform(value, lambda x: as_type(x, old.elementType, new.elementType))
    if isinstance(new, T.StringType) and isinstance(old, T.StructType | T.ArrayType | T.MapType):
        return F.to_json(value)
    if isinstance(new, T.StringType) and isinstance(old, T.FractionalType):
        return canonical(value, old)
    return value.try_cast(new)


def as_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    held = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[(as_type(col(f.name), held[f.name], f.dataType) if f.name in held else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def replace_rows(spark: SparkSession, name: str, location: str, rows: DataFrame) -> None:
    """Give a table new rows, in the types they have, written to a folder of its own beside the old one.

    The old table stays as it is until the new one is complete.  Then two
    renames put the new one in its place; ``settle`` finishes them if they were
    cut short.
    """
    settle(spark, name)
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"] == "comment" or "." not in r["key"]}
    path = f"{location.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    rows = rows.select(*[col(c) for c in rows.columns if c not in parts], *map(col, parts))
    writer = _shaped(rows, parts).write.format("parquet")
    (writer.partitionBy(*parts) if parts else writer).save(path)
    fresh = beside(name, uuid.uuid4().hex[:12])
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
    by = f" PARTITIONED BY ({', '.join(map(quote, parts))})" if parts else ""
    spark.sql(f"CREATE TABLE {fresh} ({columns}) USING parquet{by} LOCATION '{_escape(path)}'")
    if parts:
        spark.sql(f"MSCK REPAIR TABLE {fresh}")
    set_table_metadata(spark, fresh, None, {k: v for k, v in properties.items() if k != "transient_lastDdlTime"})
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {beside(name, READY)}")
    settle(spark, name)


READY, REPLACED = "ready", "replaced"


def beside(name: str, mark: str) -> str:
    """The name of a table that is about to take, or has given up, the place of table ``name``."""
    return f"{name[:-1]}__{mark}`" if name.endswith("`") else f"{name}__{mark}"


def settle(spark: SparkSession, name: str) -> None:
    """Put a complete replacement in its table's place.  Nothing happens if there is none."""
    ready, replaced = beside(name, READY), beside(name, REPLACED)
    if spark.catalog.tableExists(ready):
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE IF EXISTS {replaced}")
            spark.sql(f"ALTER TABLE {name} RENAME TO {replaced}")
        spark.sql(f"ALTER TABLE {ready} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {replaced}")


def append_with_new_columns(df: DataFrame, name: str, location: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to table ``name``, first widening the table by any new columns.

    Columns the table lacks are added in place (older rows read them as
    NULL); columns ``df`` lacks are filled with NULL; values bind by name.  If
    a column's new values do not fit its type, the table is rewritten in the
    wider one first.
    """
    spark = df.sparkSession
    settle(spark, name)
    if not spark.catalog.tableExists(name):
        write_table(df, name, location, mode="append", partition_by=partition_by)
        return
    target = spark.table(name)
    existing = {f.name for f in target.schema.fields}
    new_fields = [f for f in df.schema.fields if f.name not in existing]
    if new_fields:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new_fields)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        target = spark.table(name)
    incoming = {f.name: f.dataType for f in df.schema.fields}
    schema = T.StructType([T.StructField(f.name, common_type(f.name, target, df) if incoming.get(f.name, f.dataType) != f.dataType else f.dataType) for f in target.schema.fields])
    if [f.dataType.simpleString() for f in schema.fields] != [f.dataType.simpleString() for f in target.schema.fields]:
        replace_rows(spark, name, location, as_schema(target, schema))
    aligned = as_schema(df, schema)
    _shaped(aligned, partition_by).write.format("parquet").mode("append").insertInto(name)
    spark.catalog.refreshTable(name)


def observe_rows(df: DataFrame, label: str = "rows") -> tuple[DataFrame, "Observation"]:
    """Attach a row counter that the write itself fills in, so no second pass counts the rows.

    ``observed_rows`` reads it after the action that consumes the returned DataFrame.
    """
    from pyspark.sql import Observation

    obs = Observation(f"{label}_{uuid.uuid4().hex[:12]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(observation: "Observation") -> int:
    """Rows that a write has counted.  One found to be empty while it runs goes on without its counter."""
    try:
        return int(observation.get["rows"])
    except Py4JJavaError as missing:
        if "java.lang.AssertionError" not in str(missing.java_exception):
            raise
        return 0
