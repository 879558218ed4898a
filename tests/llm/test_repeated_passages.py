"""Search for repeats among pieces of text that are laid side by side."""

from __future__ import annotations

import numpy as np

from shoplake.llm import repeated_passages
from shoplake.llm.repeated_passages import maximal_repeats, shared_runs


def _covered(size, repeats):
    mask = np.zeros(size, bool)
    for length, occurrences in repeats:
        for begin in occurrences:
            mask[begin : begin + length] = True
    return mask


def test_only_bytes_of_shared_stretches_reach_the_suffix_array():
    random = np.random.default_rng(7)
    one, two, alone = (random.integers(97, 123, 380, dtype=np.uint8) for _ in range(3))
    two[50:300] = one[50:300]  # 250 equal bytes
    shifted = np.concatenate([random.integers(97, 123, 10, dtype=np.uint8), one[:370]])  # equal bytes at other places
    data, bounds = np.concatenate([one, two, alone, shifted]), np.arange(5) * 380
    places = np.tile(np.arange(380), 4)
    kept, runs = shared_runs(data, bounds, places)
    assert kept.tolist() == [*range(50, 300), *range(430, 680)] and runs.tolist() == [0, 250, 500]
    found = _covered(len(data), ((length, kept[at]) for length, at in maximal_repeats(data[kept], runs, places[kept])))
    assert (found == _covered(len(data), maximal_repeats(data, bounds, places))).all() and found.sum() == 500


def test_nothing_shared_leaves_nothing_to_compare():
    data, bounds = np.random.default_rng(8).integers(0, 256, 760, dtype=np.uint8), np.array([0, 380, 760])
    kept, runs = shared_runs(data, bounds, np.tile(np.arange(380), 2))
    assert not len(kept) and not list(maximal_repeats(data[kept], runs, np.zeros(0, np.int64)))


def test_only_suffixes_that_begin_a_repeat_are_sorted(monkeypatch):
    sorted_starts, sort = [], repeated_passages.suffix_array
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda data, ends, starts, *rest: sorted_starts.extend(starts.tolist()) or sort(data, ends, starts, *rest))
    one, two = np.random.default_rng(9).integers(97, 123, (2, 380), dtype=np.uint8)
    two[50:300] = one[50:300]
    two[[49, 300]] = one[[49, 300]] + 1
    repeats = list(maximal_repeats(np.concatenate([one, two]), np.arange(3) * 380, np.tile(np.arange(380), 2)))
    assert [(length, sorted(at.tolist())) for length, at in repeats] == [(250, [50, 430])] and sorted(sorted_starts) == [50, 430]


def test_repeats_of_each_length_equal_a_search_of_all_pairs():
    random = np.random.default_rng(10)
    for size in range(2, 40):
        sizes = random.integers(0, 3 * size, 8)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = random.integers(0, 2, bounds[-1], dtype=np.uint8)
        places = np.arange(len(data)) + np.repeat(1000 + random.integers(0, 2, 8) - bounds[:-1], sizes)
        wanted = np.zeros(len(data), bool)
        spans = [(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b > a]
        for a, b in spans:
            for start in range(a, b - size + 1):
                for c, d in spans:
                    other = c + places[start] - places[c]
                    if c != a and c <= other <= d - size and (data[start : start + size] == data[other : other + size]).all():
                        wanted[start : start + size] = True
        assert (_covered(len(data), maximal_repeats(data, bounds, places, size)) == wanted).all()


def test_each_text_is_hashed_once(spark, scratch, monkeypatch):
    hashed, locate = spark.sparkContext.accumulator(0), repeated_passages.map_texts
    monkeypatch.setattr(repeated_passages, "map_texts", lambda docs, compute, schema: locate(docs, lambda part: hashed.add(len(part.rows)) or compute(part), schema))
    spark.sparkContext.setCheckpointDir(scratch)
    texts = ["abcdefghij" * 30, "abcdefghij" * 30, None, ""]  # made up for this test
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents")
    rows = repeated_passages.remove_repeats(spark.read.parquet(f"{scratch}/documents")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(0, 300), (1, 300), (2, 0), (3, 0)] and hashed.value == 4
