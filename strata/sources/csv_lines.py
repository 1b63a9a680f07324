"""CSV files read in parallel, bound to each file's own header by name.

Files are read with Spark's splittable text source.  One pass notes for every
split of a file how many lines it has, how many quotes, and its first line.
Running sums over this small table tell each split where it stands: the
number of its first line, whether it begins inside a quoted field, and its
file's header.  So a large file is read by many tasks, also when quoted fields
hold line breaks.

By default every physical line is a record.  With ``multiline`` a record ends
at the first line break outside quotes.  The lines of a split that belong
together are joined where the split is read; only records that run from one
split into the next are put together afterwards.  Quotes must be balanced in
such files: after a lone one, records and line breaks change places until the
next.

Records are parsed with Spark's own CSV parser (``from_csv``), one parse per
distinct header width, into string fields plus a corrupt-record marker that
flags a field count differing from the header's.  Values are then bound to
column names by each file's header, so files whose headers list the columns
in another order, or add a column, are read correctly.  Files without a header
take the names of the pinned schema, or ``_c0``, ``_c1`` and so on.

Typing is a second step: either a pinned schema (``try_cast``; a non-empty
value that does not convert makes the record malformed) or inference (the
first of int, bigint, double, string that every non-NULL value fits).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import col
from strata.operators.sizing import broadcast_if_small
from strata.session import local_frame, stored

INFER_ORDER = ("int", "bigint", "double")
FILE = "_file"
LINE = "_line"
RAW = "_raw_line"
MTIME = "_file_modified"
HEADER = "_header"
HEADER_NAMES = "_header_names"
BAD_FIELDS = "_bad_field_count"
#: Parser options that hold for single records; encodings and the like belong to whole files.
PARSER_OPTIONS = {"escape", "charToEscapeQuoteEscaping", "nullValue", "emptyValue", "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace",
                  "unescapedQuoteHandling", "maxColumns", "maxCharsPerColumn"}


@dataclass
class CsvOptions:
    """Reader options: delimiter, quote, header and line breaks, plus a pinned schema or inference.

    ``text`` names columns that stay text whatever their values look like.
    """

    delimiter: str = ","
    quote: str = '"'
    infer: bool = True
    schema: T.StructType | None = None
    text: frozenset[str] = frozenset()
    header: bool = True
    multiline: bool = False
    extra: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.extra) - PARSER_OPTIONS)
        if unknown:
            raise ValueError(f"CSV options that cannot be honoured: {', '.join(unknown)}")

    def parser_options(self) -> dict[str, str]:
        opts = {"sep": self.delimiter, "quote": self.quote, "mode": "PERMISSIVE"}
        if self.multiline:
            # Line breaks are found by counting quotes, where a doubled quote is one quote of a field.
            opts["escape"] = self.quote
        opts.update(self.extra)
        return opts


def decoded_path(encoded: Column) -> Column:
    """``_metadata.file_path`` is a percent-encoded URI; decode it, keeping literal ``+``."""
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))


def raw_lines(spark: SparkSession, paths: Sequence[str], opts: CsvOptions, recursive: bool = False, glob: str | None = None) -> DataFrame:
    """Every physical line with its file, its split's place in the file, and a number that rises within the split."""
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if opts.multiline:
        # Carriage returns inside quotes belong to the field.
        reader = reader.option("lineSep", "\n")
    return reader.load(list(paths)).select(
        F.col("value").alias(RAW),
        F.col("_metadata.file_path").alias("_fp"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias(MTIME),
        F.monotonically_increasing_id().alias("_rid"),
    )


def split_places(raw: DataFrame, opts: CsvOptions) -> DataFrame:
    """Per split: the lines before it, whether it begins inside quotes, and its file's first line."""
    quotes = count_of(F.col(RAW), opts.quote) if opts.multiline else F.lit(0)
    splits = stored(raw.groupBy("_fp", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_r0"), F.sum(quotes).alias("_quotes"), F.min_by(RAW, "_rid").alias("_first")), "splits")
    in_order = Window.partitionBy("_fp").orderBy("_split")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return splits.select(
        "_fp", "_split", "_r0", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        (F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2 == 1).alias("_inside"), F.first("_first").over(in_order).alias(HEADER))


def placed_lines(raw: DataFrame, places: DataFrame) -> DataFrame:
    """The lines with ``_file`` (decoded path), ``_line`` (1-based) and what is known of their split."""
    line = (F.col("_before") + (F.col("_rid") - F.col("_r0")) + 1).cast("int")
    return raw.join(broadcast_if_small(places, 1_000_000), ["_fp", "_split"]).withColumns({FILE: decoded_path(F.col("_fp")), LINE: line}).drop(
        "_fp", "_rid", "_r0", "_before")


def numbered_lines(spark: SparkSession, paths: Sequence[str], recursive: bool = False, glob: str | None = None) -> DataFrame:
    """Every physical line of the files with ``_file`` and ``_line``."""
    raw = raw_lines(spark, paths, CsvOptions(), recursive, glob)
    return placed_lines(raw, split_places(raw, CsvOptions())).select(FILE, LINE, RAW, MTIME)


def count_of(text: Column, part: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))


def joined_lines(lines: DataFrame, quote: str) -> DataFrame:
    """The records of numbered lines whose quoted fields may hold line breaks; ``_line`` is where a record begins."""
    split = Window.partitionBy(FILE, "_split").orderBy(LINE)
    before = F.coalesce(F.sum("_quotes").over(split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("_inside").cast("int")
    lines = lines.withColumn("_quotes", count_of(F.col(RAW), quote)).withColumn("_even", before % 2 == 0)
    lines = lines.withColumn("_record", F.count_if("_even").over(split.rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("_open", F.col("_even") == (F.col("_quotes") % 2 == 1))

    def together(parts: DataFrame, *keys: str) -> DataFrame:
        held = F.array_sort(F.collect_list(F.struct(LINE, RAW)))
        text = F.array_join(F.transform(held, lambda x: x[RAW]), "\n")
        return parts.groupBy(FILE, *keys).agg(F.min(LINE).alias(LINE), text.alias(RAW), F.max_by("_open", LINE).alias("_open"), F.first(MTIME).alias(MTIME))

    parts = together(lines, "_split", "_record")
    runs_on = (F.col("_record") == 0) | F.col("_open")
    begun = F.count_if(F.col("_record") > 0).over(Window.partitionBy(FILE).orderBy(LINE))
    columns = [FILE, LINE, RAW, MTIME]
    records = parts.where(~runs_on).select(columns).union(together(parts.where(runs_on).withColumn("_begun", begun), "_begun").select(columns))
    return records.withColumn(RAW, F.regexp_replace(RAW, "\r$", ""))


def header_names(header: Column, opts: CsvOptions) -> Column:
    """The column names in a header."""
    q = re.escape(opts.quote)
    names = F.split(F.regexp_replace(header, "^\ufeff", ""), f"{re.escape(opts.delimiter)}(?=(?:[^{q}]*{q}[^{q}]*{q})*[^{q}]*$)", -1)
    bare = lambda n: F.regexp_replace(F.regexp_replace(n, f"^{q}(.*){q}$", "$1"), q + q, "\\" + opts.quote)
    return F.transform(names, bare)


def with_layout(heads: DataFrame, opts: CsvOptions) -> tuple[DataFrame, list[str], list[int]]:
    """``heads`` with the names in each header and where each column stands in it; the columns, and the headers' widths.

    The most common header decides the columns' order; ties go by its text.
    """
    heads = heads.withColumn(HEADER_NAMES, header_names(F.col(HEADER), opts))
    seen = heads.groupBy(HEADER, HEADER_NAMES).agg(F.count(F.lit(1)).alias("files")).select(
        (-F.col("files")).alias("rare"), HEADER, F.size(HEADER_NAMES).alias("width"), F.posexplode(HEADER_NAMES).alias("at", "name"))
    names = seen.groupBy("name").agg(F.min(F.struct("rare", HEADER, "at")).alias("first"), F.collect_set("width").alias("widths")).orderBy("first").collect()
    columns = [r["name"] for r in names]
    at = F.transform(F.array(*map(F.lit, columns)), lambda c: F.array_position(HEADER_NAMES, c).cast("int")) if columns else F.array()
    return heads.withColumn("_at", at), columns, sorted({w for r in names for w in r["widths"]})


def records_with_layout(spark: SparkSession, paths: Sequence[str], opts: CsvOptions, recursive: bool, glob: str | None) -> tuple[DataFrame, list[str], list[int]]:
    """Every record of the files with its header's layout, and the columns and widths of all headers."""
    raw = raw_lines(spark, paths, opts, recursive, glob)
    places = split_places(raw, opts)
    if opts.header and not opts.multiline:
        places, columns, widths = with_layout(places, opts)
        return placed_lines(raw, places).where(F.col(LINE) > 1), columns, widths
    records = placed_lines(raw, places)
    if opts.multiline:
        records = joined_lines(records, opts.quote)
    if opts.header:
        heads, columns, widths = with_layout(stored(records.where(F.col(LINE) == 1).select(FILE, F.col(RAW).alias(HEADER)), "headers"), opts)
        return records.where(F.col(LINE) > 1).join(broadcast_if_small(heads, 1_000_000), FILE), columns, widths
    if opts.schema is not None:
        columns = opts.schema.fieldNames()
    else:
        columns = [f"_c{i}" for i in range(records.select(F.max(F.size(header_names(F.col(RAW), opts)))).first()[0] or 0)]
    layout = {HEADER: F.lit(None).cast("string"), HEADER_NAMES: F.array(*map(F.lit, columns)), "_at": F.array(*[F.lit(i + 1) for i in range(len(columns))])}
    return records.withColumns(layout), columns, [len(columns)]


def bind_by_header(records: DataFrame, columns: Sequence[str], widths: Sequence[int], opts: CsvOptions) -> DataFrame:
    """Parse each record by its header's width and bind the fields to the columns; all are still text."""
    options = dict(opts.parser_options(), columnNameOfCorruptRecord="_corrupt")
    records = records.where(~F.col(RAW).rlike(r"^\s*$"))
    fields, bad = F.lit(None), F.lit(None)
    for w in widths:
        ddl = ", ".join(f"_c{i} string" for i in range(w)) + ", _corrupt string"
        own = F.size(HEADER_NAMES) == w
        records = records.withColumn(f"_p{w}", F.when(own, F.from_csv(F.col(RAW), ddl, options)))
        fields = F.when(own, F.array(*[F.col(f"_p{w}._c{i}") for i in range(w)])).otherwise(fields)
        bad = F.when(own, F.col(f"_p{w}._corrupt").isNotNull()).otherwise(bad)
    records = records.withColumn("_fields", fields)
    return records.select(FILE, LINE, RAW, MTIME, HEADER, HEADER_NAMES, F.coalesce(bad, F.lit(False)).alias(BAD_FIELDS),
                          *[F.get("_fields", F.get("_at", F.lit(k)) - 1).alias(c) for k, c in enumerate(columns)])


def infer_types_by(records: DataFrame, columns: Sequence[str], *keys: str) -> dict[str | None, dict[str, str]]:
    """For the records of each key: per column, the first of int, bigint, double that every non-NULL value fits, else string.

    One aggregate over all records: counts of values failing each cast.
    """
    aggs = []
    for i, c in enumerate(columns):
        for t in INFER_ORDER:
            failed = col(c).isNotNull() & col(c).try_cast(t).isNull()
            aggs.append(F.count(F.when(failed, F.lit(1))).alias(f"f{i}_{t}"))
    if not aggs:
        return {}
    return {row[keys[0]] if keys else None: {c: next((t for t in INFER_ORDER if row[f"f{i}_{t}"] == 0), "string") for i, c in enumerate(columns)}
            for row in records.groupBy(*keys).agg(*aggs).collect()}


def infer_types(records: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """The types of the columns over all records."""
    return infer_types_by(records, columns).get(None, {})


def typed_records(records: DataFrame, columns: Sequence[str], types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Cast the bound string columns; ``_malformed`` marks field-count or conversion failures."""
    casts = []
    failures = []
    for c in columns:
        t = types.get(c, "string")
        dt = t if isinstance(t, T.DataType) else T._parse_datatype_string(t)
        if isinstance(dt, T.StringType):
            casts.append(col(c).alias(c))
        else:
            v = col(c).try_cast(dt)
            casts.append(v.alias(c))
            failures.append(col(c).isNotNull() & v.isNull())
    failed = F.col(BAD_FIELDS)
    for f in failures:
        failed = failed | f
    return records.select(F.col(FILE), F.col(LINE), F.col(RAW), F.col(MTIME), HEADER, HEADER_NAMES, *casts,
                          failed.alias("_malformed"))


def read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    opts: CsvOptions,
    recursive: bool = False,
    glob: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """CSV records of the files bound by header name and typed.

    With a pinned schema its columns come first in schema order (absent
    ones NULL), then any header column the schema does not name, as text.
    Returns ``(records, payload column names)``; records also carry
    ``_file``, ``_line``, ``_raw_line``, ``_header``, ``_header_names`` and
    ``_malformed``.
    """
    records, columns, widths = records_with_layout(spark, paths, opts, recursive, glob)
    if not columns:
        empty = local_frame(spark,
            [], f"{FILE} string, {LINE} int, {RAW} string, {MTIME} timestamp, {HEADER} string, {HEADER_NAMES} array<string>, _malformed boolean"
        )
        return empty, []
    bound = bind_by_header(records, columns, widths, opts)
    if opts.schema is not None:
        pinned = [f.name for f in opts.schema.fields]
        for n in pinned:
            if n not in columns:
                bound = bound.withColumn(n, F.lit(None).cast("string"))
        ordered = pinned + [c for c in columns if c not in pinned]
        types = {f.name: f.dataType for f in opts.schema.fields}
        return typed_records(bound, ordered, types), ordered
    if opts.infer:
        types = infer_types(bound, [c for c in columns if c not in opts.text])
    else:
        types = {}
    return typed_records(bound, columns, types), columns
