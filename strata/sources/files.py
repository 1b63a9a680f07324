"""The landing-area manifest: every file under a root, with its table group.

Tasks list the folders below the root side by side, so a large landing area
never passes through the driver.  Spark's own file sources cannot list them,
because they hide names starting with ``_`` or ``.`` and skip empty files,
while the manifest must show every file.  Only metadata (path, size,
modification time) is listed; everything after that (extension filter, table
naming, collisions, grouping) is a DataFrame plan.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.session import local_frame, stored
from strata.functions.names import clean_table_name, file_extension, file_name, file_stem, first_folder

LISTED = "path string, relpath string, size bigint, modified_ms bigint"
MOST_LISTERS = 200
INGESTIBLE = ("csv", "json")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _opened(root: str) -> tuple[pafs.FileSystem, str, str] | None:
    """The file system of a root, the root's path in it, and what stands before paths; None for an unknown scheme."""
    uri = root
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    elif "://" not in uri:
        uri = "file://" + os.path.abspath(uri)
    try:
        filesystem, base = pafs.FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return None
    return filesystem, base.rstrip("/"), "file:" if isinstance(filesystem, pafs.LocalFileSystem) else uri.split("://", 1)[0] + "://"


def _entries(filesystem: pafs.FileSystem, folder: str, base: str, prefix: str) -> tuple[list[tuple[str, str, int, int]], list[str]]:
    """Files and folders right in a folder."""
    files, folders = [], []
    for info in filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True)):
        if info.type == pafs.FileType.Directory:
            folders.append(info.path)
        elif info.type == pafs.FileType.File:
            files.append((prefix + info.path, info.path[len(base) + 1:], int(info.size or 0), int((info.mtime_ns or 0) // 1_000_000)))
    return files, folders


def _below(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists folders of a root to any depth, a folder at a time."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base, prefix = _opened(root)
        for batch in batches:
            waiting = batch.column(0).to_pylist()
            while waiting:
                files, folders = _entries(filesystem, waiting.pop(), base, prefix)
                waiting += folders
                if files:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files)], ["path", "relpath", "size", "modified_ms"])

    return walk


def _list_with_hadoop(spark: SparkSession, root: str) -> list[tuple[str, str, int, int]]:
    base, fs = _hadoop_path(spark, root)
    qualified_root = fs.makeQualified(base).toUri().getPath().rstrip("/")
    rows = []
    if fs.exists(base):
        it = fs.listFiles(base, True)
        while it.hasNext():
            st = it.next()
            p = st.getPath()
            full = p.toUri().getPath()
            rel = full[len(qualified_root) + 1:] if full.startswith(qualified_root + "/") else p.getName()
            rows.append((p.toString(), rel, st.getLen(), st.getModificationTime()))
    return rows


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` at any depth, including empty and ``_``-prefixed files.

    ``path`` is the fully qualified, decoded path; ``relpath`` is the path
    below the root with ``/`` separators, case kept.  The driver lists the root
    itself, tasks its folders.  A root that only Hadoop can open is listed by
    the Hadoop API in one call.
    """
    opened = _opened(root)
    if opened is None:
        df = local_frame(spark, _list_with_hadoop(spark, root), LISTED)
    else:
        files, folders = _entries(opened[0], opened[1], *opened[1:])
        df = local_frame(spark, files, LISTED)
        if folders:
            deeper = local_frame(spark, [(f,) for f in folders], "folder string").repartition(min(len(folders), MOST_LISTERS), "folder")
            df = df.union(stored(deeper.mapInArrow(_below(root), LISTED), "listing"))
    name = file_name(F.col("relpath"))
    return df.select(
        "path", "relpath", name.alias("name"), file_extension(name).alias("ext"), "size", "modified_ms"
    )


def ingestible(manifest: DataFrame) -> DataFrame:
    """Only files whose lower-cased extension is exactly ``csv`` or ``json``."""
    return manifest.filter(F.col("ext").isin(*INGESTIBLE))


def with_table_names(manifest: DataFrame, naming: str = "folder") -> DataFrame:
    """Add ``raw_name`` and ``clean_name`` of each file's table group.

    ``folder``: the first folder of nested files, the stem of root files.
    ``filename``: the stem wherever the file sits.  Any other mode fails.
    """
    stem = file_stem(F.col("name"))
    if naming == "folder":
        raw = F.coalesce(first_folder(F.col("relpath")), stem)
    elif naming == "filename":
        raw = stem
    else:
        raise ValueError(f"unknown table naming {naming!r}; use 'folder' or 'filename'")
    return manifest.withColumn("raw_name", raw).withColumn("clean_name", clean_table_name(F.col("raw_name")))


def resolve_collisions(named: DataFrame) -> DataFrame:
    """Add ``table_name``: raw names cleaning alike get ``_2``, ``_3`` ... in raw byte order.

    The first raw name (ascending binary order) keeps the clean name.  Names
    that clean to nothing keep a NULL ``table_name``.
    """
    raws = named.select("raw_name", "clean_name").distinct().filter(F.col("clean_name").isNotNull())
    rank = F.dense_rank().over(Window.partitionBy("clean_name").orderBy(F.col("raw_name").cast("binary")))
    final = raws.withColumn(
        "table_name",
        F.when(rank == 1, F.col("clean_name")).otherwise(F.concat(F.col("clean_name"), F.lit("_"), rank.cast("string"))),
    ).select("raw_name", "table_name")
    return named.join(final, "raw_name", "left")


def table_groups(spark: SparkSession, root: str, naming: str = "folder") -> DataFrame:
    """The ingestible files of ``root`` with their final table names (NULL when the name is empty)."""
    return resolve_collisions(with_table_names(ingestible(list_files(spark, root)), naming))


def group_counts(named: DataFrame) -> DataFrame:
    """Per clean, non-empty name: files, CSV files and JSON files."""
    return (
        named.filter(F.col("clean_name").isNotNull())
        .groupBy(F.col("clean_name").alias("table_name"))
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.count(F.when(F.col("ext") == "csv", F.lit(1))).alias("csv_files"),
            F.count(F.when(F.col("ext") == "json", F.lit(1))).alias("json_files"),
        )
    )
