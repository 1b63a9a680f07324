"""Bronze: load every table group of a landing folder into its bronze table.

Planning is a DataFrame job over the file manifest (one row per table comes
back to the driver).  Loading runs one Spark write per table: records are
read (CSV bound by header name, or JSON Lines / arrays), stamped with lineage
and the payload hash, de-duplicated within the load on the hash, and
appended to a table partitioned by ``p_ingest_date``; a table is created when
absent and widened when records bring new columns.  A failing table is
reported and the others go on.
"""

from __future__ import annotations

import datetime
import traceback
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.bronze_columns import INGEST_DATE
from strata.operators import dedupe, lineage
from strata.operators.sinks import (
    append_with_new_columns,
    observe_rows,
    observed_rows,
    qualified,
    set_table_metadata,
    write_table,
)
from strata.sources import csv_lines, files, json_records
from strata.session import local_frame

CSV_GLOB = "*.[cC][sS][vV]"
JSON_GLOB = "*.[jJ][sS][oO][nN]"
DEFAULT_PARTITION_BY = (INGEST_DATE,)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("skipped_file_count", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("table_rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("exception", T.StringType()),
    ]
)

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("skipped_file_count", T.LongType()),
        T.StructField("partition_by", T.ArrayType(T.StringType())),
        T.StructField("delimiter", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


@dataclass
class TableOptions:
    """Settings of one table: reader options, inference, pinned schema, partition columns, de-duplication.

    The same settings hold for batch loads and streams.  One that a table's
    files cannot honour fails its load.
    """

    delimiter: str | None = None
    quote: str | None = None
    header: bool = True
    multiline: bool = False
    infer: bool = True
    schema: T.StructType | None = None
    partition_by: Sequence[str] | None = None
    dedupe: bool = True
    extra: Mapping[str, str] = field(default_factory=dict)


@dataclass
class TablePlan:
    """What loading one table group means: its files, format and options."""

    table_name: str | None
    raw_name: str
    format: str
    file_count: int
    skipped_file_count: int
    folder: str | None
    paths: list[str]
    options: TableOptions
    at_root: bool = False

    @property
    def partition_by(self) -> list[str]:
        p = self.options.partition_by
        return list(DEFAULT_PARTITION_BY if p is None else p)

    @property
    def delimiter(self) -> str | None:
        if self.format != "csv":
            return None
        return self.options.delimiter or ","


def plan_tables(
    spark: SparkSession,
    root: str,
    naming: str = "folder",
    options: Mapping[str, TableOptions] | None = None,
) -> list[TablePlan]:
    """One plan per table group of the landing folder (collisions resolved, empty names kept).

    A group is CSV when it holds any CSV file (its JSON files are then
    skipped), else JSON.  Groups named after a first folder are read by
    folder; root files and file-name groups are read by path.
    """
    options = options or {}
    named = files.resolve_collisions(files.with_table_names(files.ingestible(files.list_files(spark, root)), naming))
    groups = (
        named.groupBy("raw_name", "table_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("ext") == "csv", F.lit(1))).alias("csv"),
            F.max(F.col("relpath").contains("/")).alias("nested"),
        )
        .orderBy("raw_name")
        .collect()
    )
    # File lists come back only for groups read by path: root files, file-name groups and JSON
    # groups (whose files are split into JSON Lines and arrays); folder CSV groups are read by folder.
    by_folder = {g["raw_name"]: naming == "folder" and bool(g["nested"]) for g in groups}
    fmt_of = {g["raw_name"]: "csv" if g["csv"] > 0 else "json" for g in groups}
    need_paths = [r for r, f in fmt_of.items() if f == "json" or not by_folder[r]]
    paths: dict[str, list[str]] = {r: [] for r in need_paths}
    if need_paths:
        listed = (
            named.filter(F.col("raw_name").isin(need_paths))
            .select("raw_name", "ext", "path")
            .orderBy("raw_name", "path")
            .collect()
        )
        for row in listed:
            if row["ext"] == fmt_of[row["raw_name"]]:
                paths[row["raw_name"]].append(row["path"])
    counts_kept = {
        g["raw_name"]: (g["csv"] if fmt_of[g["raw_name"]] == "csv" else g["n"] - g["csv"]) for g in groups
    }
    plans = []
    root_uri = root.rstrip("/")
    for g in groups:
        raw = g["raw_name"]
        plans.append(
            TablePlan(
                table_name=g["table_name"],
                raw_name=raw,
                format=fmt_of[raw],
                file_count=g["n"],
                skipped_file_count=g["n"] - counts_kept[raw],
                folder=f"{root_uri}/{raw}" if by_folder[raw] else None,
                paths=paths.get(raw, []),
                options=options.get(g["table_name"] or "", TableOptions()),
                at_root=naming == "folder" and not g["nested"],
            )
        )
    return plans


def csv_options(o: TableOptions, known: T.StructType | None = None) -> csv_lines.CsvOptions:
    return csv_lines.CsvOptions(
        delimiter=o.delimiter or ",", quote=o.quote or '"', infer=o.infer, schema=o.schema, header=o.header, multiline=o.multiline, extra=o.extra,
        text=frozenset(f.name for f in known or [] if isinstance(f.dataType, T.StringType)),
    )


def read_records(spark: SparkSession, plan: TablePlan, known: T.StructType | None = None) -> tuple[DataFrame, list[str], str, str]:
    """Records of one table group: ``(records, payload columns, rescued column, file column)``.

    What the table is ``known`` to hold as text is read as text, so codes keep their zeros.
    """
    o = plan.options
    if plan.format == "csv":
        opts = csv_options(o, known)
        if plan.folder:
            recs, cols = csv_lines.read_csv_records(spark, [plan.folder], opts, recursive=True, glob=CSV_GLOB)
        else:
            recs, cols = csv_lines.read_csv_records(spark, plan.paths, opts)
        recs = recs.withColumn("_rescued", F.when(F.col("_malformed"), F.col(csv_lines.RAW)))
        return recs, cols, "_rescued", csv_lines.FILE
    for_csv = [name for name in ("delimiter", "quote", "header", "multiline", "extra") if getattr(o, name) != getattr(TableOptions(), name)]
    if for_csv:
        raise ValueError(f"settings that JSON files cannot honour: {', '.join(for_csv)}")
    recs = json_records.read_json_records(spark, plan.paths, o.schema, o.infer, known)
    cols = [c for c in recs.columns if c not in (json_records.FILE, json_records.CORRUPT, json_records.MTIME)]
    return recs, cols, json_records.CORRUPT, json_records.FILE


def bronze_records(
    spark: SparkSession, plan: TablePlan, load_ts: datetime.datetime | None = None, known: T.StructType | None = None
) -> tuple[DataFrame, list[str]]:
    """The bronze rows of one group for one load, de-duplicated on the hash unless turned off."""
    recs, payload, rescued, file_col = read_records(spark, plan, known)
    if not payload:
        return None, []
    df = lineage.add_lineage(recs, payload, plan.format, file_col, load_ts, rescued)
    if plan.options.dedupe:
        df = dedupe.dedupe_by_hash(df)
    return df, payload


def bronze_comment(plan: TablePlan) -> str:
    return (f"Bronze rows of the '{plan.raw_name}' {plan.format} files: payload as landed plus lineage "
            f"(_ingest_ts, _ingest_file_path, _ingest_file_name, _source_format), the payload hash "
            f"_input_record_hash and p_ingest_date.")


def bronze_properties(plan: TablePlan) -> dict[str, str]:
    return {
        "layer": "bronze",
        "source_format": plan.format,
        "partitioned_by": ",".join(plan.partition_by),
        "dedupe_on": "_input_record_hash" if plan.options.dedupe else "none",
    }


def error_text(exc: Exception) -> str:
    return "".join(traceback.format_exception_only(type(exc), exc)).strip()


@dataclass
class LoadResult:
    table_name: str | None
    format: str
    file_count: int | None
    skipped_file_count: int | None
    rows_written: int | None
    table_rows: int | None
    status: str
    exception: str | None = None

    def row(self) -> tuple:
        return (self.table_name, self.format, self.file_count, self.skipped_file_count, self.rows_written,
                self.table_rows, self.status, self.exception)


def load_table(
    spark: SparkSession,
    plan: TablePlan,
    database: str,
    location: str,
    load_ts: datetime.datetime | None = None,
    mode: str = "append",
) -> LoadResult:
    """Load one planned group into ``database.table_name`` (append, or overwrite)."""
    if not plan.table_name:
        return LoadResult("", plan.format, None, None, None, None, "ERROR",
                          f"raw name {plan.raw_name!r} cleans to an empty table name")
    name = qualified(database, plan.table_name)
    path = f"{location}/{plan.table_name}"
    try:
        df, payload = bronze_records(spark, plan, load_ts)
        exists = spark.catalog.tableExists(name)
        before = spark.table(name).count() if exists and mode == "append" else 0
        if df is None:
            rows = spark.table(name).count() if exists else 0
            if mode == "overwrite" and exists:
                empty = local_frame(spark, [], spark.table(name).schema)
                write_table(empty, name, path, mode="overwrite", partition_by=plan.partition_by,
                            comment=bronze_comment(plan), properties=bronze_properties(plan))
                rows = 0
            return LoadResult(plan.table_name, plan.format, plan.file_count, plan.skipped_file_count, 0, rows,
                              "SKIPPED")
        df, written = observe_rows(df, f"bronze_{plan.table_name}")
        if mode == "overwrite":
            write_table(df, name, path, mode="overwrite", partition_by=plan.partition_by,
                        comment=bronze_comment(plan), properties=bronze_properties(plan))
        else:
            created = not exists
            append_with_new_columns(df, name, path, partition_by=plan.partition_by)
            if created:
                set_table_metadata(spark, name, bronze_comment(plan), bronze_properties(plan))
        spark.catalog.refreshTable(name)
        added = observed_rows(written)
        status = "OK" if added > 0 else "SKIPPED"
        return LoadResult(plan.table_name, plan.format, plan.file_count, plan.skipped_file_count, added,
                          before + added, status)
    except Exception as exc:
        return LoadResult(plan.table_name, plan.format, plan.file_count, plan.skipped_file_count, None, None,
                          "ERROR", error_text(exc))


def run_bronze(
    spark: SparkSession,
    root: str,
    database: str,
    location: str,
    naming: str = "folder",
    options: Mapping[str, TableOptions] | None = None,
    load_ts: datetime.datetime | None = None,
    only_tables: Sequence[str] | None = None,
    mode: str = "append",
    parallelism: int = 8,
) -> DataFrame:
    """Load every table group (or only ``only_tables``); one status row per table, failures included.

    New tables that are alike are loaded together, the others one by one.
    """
    from strata.plans.alike import load_all_alike

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    load_ts = load_ts or datetime.datetime.now(datetime.timezone.utc)
    plans = [p for p in plan_tables(spark, root, naming, options)
             if only_tables is None or p.table_name in only_tables]
    named = [p for p in plans if p.table_name]
    done = {r.table_name: r for r in load_all_alike(spark, named, database, location, load_ts)}
    alone = [p for p in named if p.table_name not in done]
    done |= {r.table_name: r for r in _each(alone, lambda p: load_table(spark, p, database, location, load_ts, mode), parallelism)}
    results = [done[p.table_name].row() for p in named]
    unnamed = [p for p in plans if not p.table_name]
    if unnamed:
        # Every group whose name cleans to nothing is one failed table with an empty name.
        fmt = "csv" if any(p.format == "csv" for p in unnamed) else "json"
        raws = ", ".join(repr(p.raw_name) for p in unnamed)
        results.append(("", fmt, None, None, None, None, "ERROR", f"raw names {raws} clean to an empty table name"))
    return local_frame(spark, results, SUMMARY_SCHEMA)


def _each(items, fn, parallelism: int):
    """``fn`` over ``items`` with up to ``parallelism`` Spark jobs in flight, results in input order.

    Tables are independent, so their jobs can share the cluster; one
    table's failure is already turned into its own status row by ``fn``.
    """
    if parallelism <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fn, items))


def dry_run(
    spark: SparkSession,
    root: str,
    naming: str = "folder",
    options: Mapping[str, TableOptions] | None = None,
    sample_rows: int = 3,
    parallelism: int = 4,
) -> tuple[DataFrame, dict[str, tuple[str, list]]]:
    """Plan rows for every group without writing, plus each table's read schema and sample rows."""
    from strata.plans.alike import alike_groups, sample_records

    plans = plan_tables(spark, root, naming, options)
    rows = [(p.table_name, p.format, p.file_count, p.skipped_file_count, p.partition_by, p.delimiter, "SKIPPED")
            for p in plans if p.table_name]
    unnamed = [p for p in plans if not p.table_name]
    if unnamed:
        fmt = "csv" if any(p.format == "csv" for p in unnamed) else "json"
        files_of = [sum(n) for n in zip(*[(p.file_count, p.skipped_file_count) for p in unnamed])]
        rows.append(("", fmt, *files_of, list(DEFAULT_PARTITION_BY), "," if fmt == "csv" else None, "ERROR"))

    def preview(plan: TablePlan):
        recs, payload, _, _ = read_records(spark, plan)
        if not payload:
            return plan.table_name, ("", [])
        shown = recs.select(*payload)
        return plan.table_name, (shown.schema.simpleString(), shown.limit(sample_rows).collect())

    previews = {}
    for alike in alike_groups(spark, plans):
        previews |= sample_records(spark, alike, sample_rows)
    previews |= _each([p for p in plans if p.table_name and p.table_name not in previews], preview, parallelism)
    return local_frame(spark, rows, PLAN_SCHEMA), previews
