"""Benchmark items with the most replaced words that still count, and short items."""

from __future__ import annotations

from shoplake.llm import decontamination


def test_masks_hit_every_overlap_that_counts():
    masks = [sum(1 << (mask[-1] - at) for at in mask) for mask in decontamination.MASKS]
    unhit = {(0, 0, 0)}  # last six words as bits, equal words, equal words less three for each other one
    for _ in range(40):
        longer = {(last << 1 & 63 | same, equal + same, score + (1 if same else -3)) for last, equal, score in unhit for same in (0, 1)}
        unhit = {x for x in longer if x[2] >= 0 and not any(x[0] & mask == mask for mask in masks)}
        assert all(equal < 7 for _, equal, _ in unhit)


def test_replaced_words_and_short_items(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    # Made-up words.
    item = [f"w{k}" for k in range(40)]
    every_fourth = [w if k % 4 != 3 else "other" for k, w in enumerate(item)]
    texts = [every_fourth, ["x", *item[:3], "y"], ["x", "s1", "s2", "s3", "y"], ["s1", "s2", "x", "s3"], ["t1", "t2", "t3", "t4", "t5", "t6", "t7"], ["t1", "t2", "t3", "t4", "t5", "t6", "x"]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "s1 s2 s3"), (3, "t1 t2 t3 t4 t5 t6 t7"), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.matched_words) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1, 30), (2, 2, 3), (4, 3, 7)}
