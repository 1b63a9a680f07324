"""Eigendecompositions and whitened components against NumPy's own eigenvectors and whole-number arithmetic."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import whitening


def test_rank_one_updates_keep_an_exact_decomposition():
    rng = np.random.default_rng(3)
    terms = [*rng.normal(size=(30, 6)), np.zeros(6), np.eye(6)[2], np.eye(6)[2] * 3, np.ones(6) * 1e-9, *rng.normal(size=(5, 6)) * 1e3]
    values, vectors = reduce(lambda s, t: whitening.updated(*s, t), terms, (np.zeros(6), np.eye(6)))
    held = sum(np.outer(t, t) for t in terms)
    assert np.allclose(vectors @ np.diag(values) @ vectors.T, held, rtol=0, atol=1e-12 * np.abs(held).max())
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-13)


@pytest.mark.parametrize("rows", [1, 5, 40, 200])
def test_blocks_and_parts_of_any_size_give_one_decomposition(rows):
    rng = np.random.default_rng(4)
    data = np.floor(rng.normal(size=(200, 8)) * [90, 90, 40, 7, 3, 3, 1, 0])
    parts = [reduce(whitening.with_vectors, np.array_split(half, max(1, len(half) // rows)), whitening.nothing_seen(8)) for half in (data[:77], data[77:])]
    found = whitening.both(*parts)
    centred = data - data.mean(0)
    assert (found.n, found.sums.tolist()) == (200, data.sum(0).tolist())
    assert np.allclose(found.eigenvectors @ np.diag(found.eigenvalues) @ found.eigenvectors.T, centred.T @ centred, atol=1e-6)


def test_whitened_components_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(300, 5)) * [1, 0.6, 0.3, 0.1, 0.0]).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(900, rows[0][1]), (901, rows[0][1]), (901, rows[1][1]), (None, rows[2][1])]
    odd = [(910, None), (911, [1.0, None, 0.0, 0.0, 0.0]), (912, [math.nan] * 5), (913, [math.inf] + [0.0] * 4), (914, []), (915, [1.0, 2.0]), (916, [1e30] * 5)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("n", F.lit("clash")).withColumn("x", F.lit(1)).repartition(7)
    found = whitening.whitened(frame.withColumnRenamed("vec_id", "id"), "id", "embedding").collect()
    whole = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, (_, v) in enumerate(rows)}
    distinct = sorted({tuple(v) for v in whole.values()})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array([[n * c - s for c, s in zip(v, sums)] for v in distinct], float) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = [k for k in np.argsort(-variances) if variances[k] > 1e-9]
    want = []
    for i, (key, _) in enumerate(rows):
        deviation = sum((n * c - s) ** 2 for c, s in zip(whole[i], sums))
        for k, o in enumerate(order, 1):
            value = np.array([c - s / n for c, s in zip(whole[i], sums)]) @ directions[:, o] / np.sqrt(variances[o])
            want.append((key if key is not None else -1, k, n, deviation, round(abs(value), 6)))
    got = [(r["id"] if r["id"] is not None else -1, r["component"], r["n"], r["deviation"], round(abs(r["whitened"]), 6)) for r in found]
    assert len(order) == 4 and len(got) == len(want)
    for a, b in zip(sorted(got), sorted(want)):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4], abs=2e-6)
    assert {r["explained"] for r in found if r["component"] == 1}.pop() == pytest.approx(variances[order[0]] / variances.sum(), rel=1e-9)
    assert {r["identity_error"] for r in found}.pop() < 1e-9


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding").count() == 0
