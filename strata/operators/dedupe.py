"""De-duplication operators.

Keeping "the newest copy per key" is written as an aggregation, not a window:
``max(struct(order columns..., other columns...))`` per key.  The aggregate is
combined map-side before the shuffle, so a key that holds a large share of
all rows is reduced inside each task instead of being sorted whole by one
task, and the tie-break on the remaining columns makes the survivor
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.bronze_columns import FILE_PATH, INGEST_TS, RECORD_HASH
from strata.functions.columns import col
from strata.functions.hashing import record_hash

_PACK = "__kept"
_HASH = "__payload_hash"


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool) -> DataFrame:
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[col(c).alias(c) for c in order + rest])
    pick: Column = F.max(packed) if newest else F.min(packed)
    kept = df.groupBy(*[col(k) for k in keys]).agg(pick.alias(_PACK))
    return kept.select(*[col(k) for k in keys], *[F.col(f"{_PACK}.{_q(c)}").alias(c) for c in order + rest]).select(
        *[col(c) for c in df.columns]
    )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (INGEST_TS, FILE_PATH)) -> DataFrame:
    """One row per key: the greatest ``order`` tuple wins (newest load, then greatest path).

    NULL key values form one group each, like GROUP BY; filter them first when
    they must go.
    """
    return _pick_per_key(df, keys, order, newest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (INGEST_TS, FILE_PATH)) -> DataFrame:
    """One row per key: the smallest ``order`` tuple wins (earliest load, then smallest path)."""
    return _pick_per_key(df, keys, order, newest=False)


def with_record_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add (or recompute) ``_input_record_hash`` over the given columns."""
    return df.withColumn(RECORD_HASH, record_hash(df.schema, columns))


def dedupe_by_hash(df: DataFrame, keep_latest: bool = False) -> DataFrame:
    """Keep one row per record hash, with deterministic lineage for the kept row.

    By default the earliest load (then smallest file path) is kept.
    """
    pick = latest_per_key if keep_latest else earliest_per_key
    return pick(df, [RECORD_HASH])


def distinct_payloads(df: DataFrame, payload: Sequence[str], keep_latest: bool = True) -> DataFrame:
    """One row per distinct payload (NULL equals NULL); lineage of the newest copy by default.

    Rows are grouped by a hash of the payload first and by the payload itself
    within equal hashes, so that sorting compares one number for each row.
    """
    pick = latest_per_key if keep_latest else earliest_per_key
    return pick(df.withColumn(_HASH, F.xxhash64(*map(col, payload))), [_HASH, *payload]).drop(_HASH)
