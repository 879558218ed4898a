"""Whitening and hard-negative mining against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, n int"


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


@pytest.fixture(scope="module")
def vectors():
    """Vectors with ties and repeated rows, and some that have to be left out; the column n clashes with an output name."""
    drawn = np.random.default_rng(4).normal(0.05, 0.2, (300, 6)).round(2).tolist()
    rows = [(k, drawn[k - k % 3 if k < 60 else k], k % 4, 0) for k in range(300)]
    odd = [None, [0.1, None, 0.2, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    return rows, [(1000 + k, vector, 1, 0) for k, vector in enumerate(odd)]


def test_whitening_equals_dense_algebra(spark, vectors):
    rows, odd = vectors
    got = whitening.whiten(spark.createDataFrame(rows + odd + [(2000, [], 1, 0), (2001, [0.5], 1, 0)], SCHEMA).repartition(3), 4, 1024, 7).collect()
    grid = np.floor(np.array([row[1] for row in rows]) * 1024).astype(int) + 7
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    want = (grid - grid.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * len(rows)
    whitened = np.zeros_like(want)
    for row in got:
        whitened[row.vec_id, row.component - 1] = row.whitened
        assert row.deviation == ((len(rows) * grid[row.vec_id] - grid.sum(0)) ** 2).sum() and row.n == len(rows)
        assert abs(row.explained - values[::-1][row.component - 1] / values.sum()) < 1e-9 and row.identity_error < 1e-9
    assert np.abs(whitened * np.sign((whitened * want).sum(0)) - want).max() < 1e-9


def test_whitening_of_nothing_and_of_equal_rows_is_empty(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(k, [0.5, 0.25], 0, 0) for k in range(5)], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [3, 200, 60_000, 1 << 26])
def test_packed_products_are_exact(size):
    draw = np.random.default_rng(1)
    anchors, rows = draw.integers(-size, size, (7, 5)), draw.integers(-size, size, (11, 5))
    assert (hard_negatives.packed_products(anchors, rows) == anchors @ rows.T).all()


def test_hard_negatives_equal_brute_force(spark, vectors, monkeypatch):
    rows, odd = vectors
    table = spark.createDataFrame(rows + odd + [(3000, [1.0] * 6, None, 0), (None, [1.0] * 6, 1, 0)], SCHEMA).repartition(3)
    grid, labels = np.floor(np.array([row[1] for row in rows]) * 256).astype(int), np.array([row[2] for row in rows])
    want = set()
    for anchor in range(0, 300, 10):
        scores = grid @ grid[anchor]
        order = np.lexsort((np.arange(300), -scores))
        for positive in [k for k in order if labels[k] == labels[anchor] and k != anchor][:5]:
            hard = [k for k in order if labels[k] != labels[anchor] and 30 * scores[positive] <= 100 * scores[k] <= 90 * scores[positive]][:10]
            want |= {(anchor, int(positive), rank, int(k), int(scores[positive]), int(scores[k])) for rank, k in enumerate(hard, 1)}
    for at_once in (hard_negatives.ANCHORS_AT_ONCE, 8):
        monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
        assert {tuple(row) for row in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()} == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
