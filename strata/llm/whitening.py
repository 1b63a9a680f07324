"""Whitened embeddings: vectors turned and scaled so that their components are uncorrelated and of variance 1.

The eigenvectors of the covariance are found incrementally.  Every partition
keeps the eigendecomposition of the vectors it has seen and updates it by
centred rank-one terms: the new eigenvalues are the roots of a secular
equation, and components that a term does not touch are deflated.  The
partitions' decompositions are combined by the same updates.  At last a
Rayleigh-Ritz step over all vectors, again distributed, gives the
eigenvectors to double precision.

A block of vectors enters as the rows of its triangular factor, which have the
same scatter about the block's mean.  So a block costs as many updates as
there are dimensions, not as many as it has vectors.

Vectors are used as whole numbers ``floor(SCALE * entry)``, so that counts, sums
and distances are exact; a constant added to all of them would change nothing.
Repeated vectors count once.  What has
no place in the space is left out: null vectors, those with a null, infinite
or NaN entry or one of ``MOST`` or more, and those whose length is not the most
common one (of equally common lengths the greater counts).  Components without
variance cannot be scaled to 1 and are left out too, so a table with fewer than
two different vectors has no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import written
from strata.sources.tables import read_table

SCALE = 64
MOST = float(1 << 24)
COMPONENTS = 16
BLOCK_BYTES = 4_000_000
#: Tasks that combine the partitions' decompositions before one task combines theirs.
COMBINERS = 32
SPECTRUM = "n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"


class Spectrum(NamedTuple):
    """Number and sum of some vectors, and the eigenvalues (rising) and eigenvectors (columns) of their scatter matrix."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    eigenvectors: np.ndarray


class Whitening(NamedTuple):
    """What turns a vector into its whitened components.  ``error`` tells how far their covariance is from the identity."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    error: float


def nothing_seen(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[i] - root[j]`` for the roots of ``1 + sum(weights / (poles - root)) = 0``; there is one above each pole.

    A root is searched as its distance from the nearer pole, halving the range
    of bit patterns that the distance can have: 64 steps find its last bit.
    """
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + ends) / 2
    above = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(0) < 0
    above[-1] = False
    nearer = np.arange(len(poles)) + above
    offsets = poles[:, None] - poles[nearer]
    sign = np.where(above, -1.0, 1.0)
    low, high = np.zeros(len(poles), np.int64), np.where(above, ends - middle, np.append((middle - poles)[:-1], weights.sum())).view(np.int64)
    while (high - low > 1).any():
        between = low + (high - low) // 2
        with np.errstate(over="ignore", divide="ignore"):
            value = 1 + (weights[:, None] / (offsets - sign * between.view(np.float64))).sum(0)
        farther = (value < 0) == (sign > 0)
        low, high = np.where(farther, between, low), np.where(farther, high, between)
    return offsets - sign * high.view(np.float64)


def updated(eigenvalues: np.ndarray, eigenvectors: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigendecomposition after ``outer(term, term)`` is added to its matrix."""
    z = term @ eigenvectors
    tiny = 8 * np.finfo(float).eps * max(eigenvalues[-1], z @ z)
    kept = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > tiny)
    if not len(kept):
        return eigenvalues, eigenvectors
    if (np.diff(eigenvalues[kept]) <= tiny).any():
        # Of equal eigenvalues any directions will do: turn them so that the term touches only one.
        eigenvectors, active = eigenvectors.copy(), [kept[0]]
        for i in kept[1:]:
            j = active[-1]
            if eigenvalues[i] - eigenvalues[j] <= tiny:
                size = np.hypot(z[i], z[j])
                c, s = z[i] / size, z[j] / size
                eigenvectors[:, [j, i]] = eigenvectors[:, [j, i]] @ np.array([[c, s], [-s, c]])
                z[i], z[j] = size, 0.0
                active[-1] = i
            else:
                active.append(i)
        kept = np.array(active)
    poles = eigenvalues[kept]
    apart = secular_roots(poles, z[kept] ** 2)
    # The weights for which these roots are exact; with them the new eigenvectors are orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    turned = (np.sign(z[kept]) * np.sqrt(np.abs((apart / between).prod(1))))[:, None] / apart
    turned /= np.sqrt((turned**2).sum(0))
    out, vectors = eigenvalues.copy(), eigenvectors.copy()
    out[kept] = poles - np.diagonal(apart)
    vectors[:, kept] = eigenvectors[:, kept] @ turned
    order = np.argsort(out, kind="stable")
    return out[order], vectors[:, order]


def combined(a: Spectrum, n: int, sums: np.ndarray, terms: np.ndarray) -> Spectrum:
    """``a`` after ``n`` more vectors, whose scatter about their own mean is that of the rows of ``terms``."""
    if not n:
        return a
    if a.n:
        terms = np.vstack([terms, np.sqrt(a.n * n / (a.n + n)) * (a.sums / a.n - sums / n)])
    return Spectrum(a.n + n, a.sums + sums, *reduce(lambda s, term: updated(*s, term), terms, a[2:]))


def with_vectors(a: Spectrum, vectors: np.ndarray) -> Spectrum:
    """``a`` after some more vectors."""
    sums = vectors.sum(0).astype(np.int64)
    centred = vectors - sums / len(vectors)
    return combined(a, len(vectors), sums, np.linalg.qr(centred, "r") if len(centred) > centred.shape[1] else centred)


def both(a: Spectrum, b: Spectrum) -> Spectrum:
    return combined(a, b.n, b.sums, (b.eigenvectors * np.sqrt(np.maximum(b.eigenvalues, 0))).T)


def whole_numbers(vector: Column) -> Column:
    """A vector's entries as whole numbers; null if it has no place in the space."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < MOST, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("int")))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The vectors of a partition, so many at once that memory stays bounded."""
    most = max(size + 1, BLOCK_BYTES // (8 * size))
    for batch in batches:
        for at in range(0, len(batch), most):
            yield matrix(batch.column(0).slice(at, most), size)


def gathered(parts: DataFrame, add: Callable[[list, list], list]) -> list:
    """The rows of all partitions added up to one, first by ``COMBINERS`` tasks and then by one."""
    kinds = parts.schema

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ([np.array(c[i].as_py()) for c in batch.columns] for batch in batches for i in range(len(batch)))
        total = reduce(add, rows, None)
        if total is not None:
            yield row_of(total, kinds.names)

    total = parts.repartition(COMBINERS).mapInArrow(added, kinds).repartition(1).mapInArrow(added, kinds).first()
    return [np.array(x) for x in total] if total else None


def row_of(values: Sequence[np.ndarray], names: Sequence[str]) -> pa.RecordBatch:
    values = [np.asarray(v) for v in values]
    return pa.RecordBatch.from_arrays([pa.array([v.ravel() if v.ndim else v.item()]) for v in values], names)


def fitted(vectors: DataFrame, size: int) -> Spectrum:
    """The eigendecomposition of distinct vectors, found by the partitions and then combined."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = reduce(with_vectors, blocks(batches, size), nothing_seen(size))
        if found.n:
            yield row_of(found, Spectrum._fields)

    def spectrum(row: Sequence[np.ndarray]) -> Spectrum:
        return Spectrum(int(row[0]), *row[1:3], row[3].reshape(size, size))

    found = gathered(vectors.mapInArrow(seen, SPECTRUM), lambda a, b: b if a is None else both(spectrum(a), spectrum(b)))
    return spectrum(found) if found else nothing_seen(size)


def scatter(vectors: DataFrame, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' coordinates along some directions, summed by the partitions."""
    size, width = directions.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(width), np.zeros((width, width))
        for block in blocks(batches, size):
            turned = (block - mean) @ directions
            n, sums, products = n + len(block), sums + turned.sum(0), products + turned.T @ turned
        yield row_of((n, sums, products), ["n", "sums", "products"])

    parts = vectors.mapInArrow(summed, "n long, sums array<double>, products array<double>")
    n, sums, products = gathered(parts, lambda a, b: b if a is None else [x + y for x, y in zip(a, b)])
    return products.reshape(width, width) / n - np.outer(sums / n, sums / n)


def fit(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of distinct vectors of whole numbers in column ``x``; None if nothing varies."""
    first = fitted(vectors, size)
    if not first.n:
        return None
    mean = first.sums / first.n
    ritz, turn = np.linalg.eigh(scatter(vectors, mean, first.eigenvectors))
    order = np.argsort(-ritz, kind="stable")
    order = order[ritz[order] > 1e-12 * max(ritz.max(), 0)][:components]
    if not len(order):
        return None
    directions = first.eigenvectors @ turn[:, order]
    directions /= np.sqrt((directions**2).sum(0))
    variances = ritz[order]
    error = np.abs(scatter(vectors, mean, directions / np.sqrt(variances)) - np.eye(len(order))).max()
    return Whitening(first.n, first.sums, variances, directions, variances / ritz.sum(), float(error))


def whitened(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    ``deviation`` is the exact squared distance from the mean, times the square
    of ``n``; it is null where a long cannot hold it.  Other columns of ``rows``
    play no part.
    """
    kind = rows.schema[key].dataType
    columns = f"`{key}` {kind.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    numbers = rows.select(F.col(key), whole_numbers(F.col(vector)).alias("x")).where("x is not null")
    common = numbers.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 1
    numbers = numbers.where(F.size("x") == size)
    model = fit(written(numbers.select("x").distinct(), "vectors"), size, components) if common else None
    if model is None:
        return rows.sparkSession.createDataFrame([], columns)
    scaled = model.directions / np.sqrt(model.variances)
    width = len(model.variances)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), size)
            centred = x - model.sums / model.n
            near = model.n**2 * (centred**2).sum(1) < 2.0**62
            exact = (x.astype(np.int64) * model.n - model.sums) * near[:, None]
            repeat = lambda values, kind: pa.array(np.repeat(values, width), kind)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(repeat(np.arange(len(x)), pa.int64())),
                pa.array(np.tile(np.arange(1, width + 1), len(x)), pa.int32()),
                repeat(np.full(len(x), model.n), pa.int64()),
                pa.array(np.repeat((exact**2).sum(1), width), pa.int64(), mask=np.repeat(~near, width)),
                pa.array((centred @ scaled).ravel(), pa.float64()),
                pa.array(np.tile(model.explained, len(x)), pa.float64()),
                pa.array(np.full(len(x) * width, model.error), pa.float64()),
            ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return numbers.mapInArrow(turned, columns)


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened components of all embeddings of a data folder."""
    return whitened(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
