"""The Jaccard join against brute force on made-up texts that share a template."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplake.llm import jaccard_join


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


@pytest.fixture(scope="module")
def template_texts():
    """Variants of one text, some with few changes and most with so many that pairs lie around the threshold."""
    draw = random.Random(2)
    template, texts = [f"w{k}" for k in range(120)], []
    for _ in range(700):
        copy = list(template)
        for place in draw.sample(range(120), draw.choice([1, 2, 4, 5, 6, 8])):
            copy[place] = f"x{draw.randrange(10_000)}"
        texts.append(" ".join(copy))
    return texts + texts[:3]


def brute_force(texts):
    sets, component = [{tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)} for text in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b]) if component[a] != component[b] else 0
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    return component


@pytest.mark.parametrize(("region", "cell"), [(24, 1 << 20), (5000, 1 << 20), (24, 20_000)], ids=["one crowd", "pairs only", "crowd divided into cells"])
def test_texts_of_one_template(spark, template_texts, monkeypatch, region, cell):
    monkeypatch.setattr(jaccard_join, "SMALL_REGION", region)
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", cell)
    docs = spark.createDataFrame(list(enumerate(template_texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(docs).collect()}
    want = brute_force(template_texts)
    assert len(set(want)) > 20 and got == dict(enumerate(want))


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string, component_id string"
    assert jaccard_join.jaccard_components(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(4, text, "x"), (4, text, "x"), (None, text, "x"), (9, text + " more", "x"), (1, None, "x")]
    got = jaccard_join.jaccard_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted([(4, 26, 4), (4, 26, 4), (None, 26, 4), (9, 27, 4), (1, 0, 1)], key=repr)


def test_rare_shingles_stay_apart_from_frequent_ones_in_much_text(spark, monkeypatch):
    """Far more shingles than counters: those of a phrase that 40 texts share still come last."""
    monkeypatch.setattr(jaccard_join, "COUNTERS", 1 << 9)
    phrase = " ".join(f"p{k}" for k in range(12))
    texts = [(" ".join(f"t{n}x{k}" for k in range(1000)) + " " + phrase,) for n in range(40)]
    docs = spark.createDataFrame(texts, "text string").repartition(3)
    rare = {r.shingle for r in jaccard_join.rare_shingles(docs, jaccard_join.shingle_frequencies(docs)).collect()}
    data = np.frombuffer(phrase.encode(), np.uint8)
    frequent = jaccard_join.shingle_sets(data, np.array([0, len(data)]))[0].view(np.int64)
    assert len(frequent) == 8 and not rare & set(frequent.tolist())
