"""Mixed orders against their targets, for many sources and for very small weights (made-up rows)."""

from __future__ import annotations

from collections import Counter

import pytest

from shoplake.llm.mixing import mix_sources


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def largest_deviation(spark, sizes, weights, block_rows):
    """The farthest that any source is from its target before the first source runs out, in rows."""
    sources = [name for name, size in sizes.items() for _ in range(size)]
    rows = mix_sources(spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string"), weights, block_rows).orderBy("mix_position").collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(sources))) and len({row.mix_position for row in rows}) == len(rows)
    placed, farthest, total = Counter(), 0.0, sum(weights.values())
    for step, row in enumerate(rows, 1):
        placed[row.source] += 1
        if placed[row.source] == sizes[row.source]:
            return farthest
        if step % block_rows == 0:
            farthest = max(farthest, *(abs(placed[name] - step * weight / total) for name, weight in weights.items()))


def test_two_hundred_equal_sources(spark):
    names = [f"s{k:03d}" for k in range(200)]
    assert largest_deviation(spark, dict.fromkeys(names, 64), dict.fromkeys(names, 1.0), 16) < 16


def test_a_very_small_weight_and_uneven_ones(spark):
    weights = {"rare": 0.001, "a": 0.5, "b": 0.25, "c": 0.149, "d": 0.07, "e": 0.03}
    assert largest_deviation(spark, {"rare": 40, "a": 6000, "b": 3000, "c": 1800, "d": 840, "e": 360}, weights, 8) < 8


def test_one_source_and_repeated_rows(spark):
    rows = mix_sources(spark.createDataFrame([(1, None), (1, None), (2, None)], "doc_id long, source string")).collect()
    assert sorted(row.mix_position for row in rows) == [0, 1, 2]
