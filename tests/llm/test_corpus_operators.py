"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm import decontamination, html_text, importance_sampling, jaccard_join, language, mixing, personal_data, quality_rules, repeated_passages, toxicity

# All texts below are made up for these tests.
SYLLABLES = {"xa": "ba be bi bo bu da de di do du".split(), "yo": "krat zopf schel wink tzum pferd glon".split()}


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def words(draw: random.Random, count: int, lang: str = "xa") -> list[str]:
    return ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(count)]


def table(spark, texts, **columns):
    rows = [(k, text, *(values[k] for values in columns.values())) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string", *(f"{name} string" for name in columns)]))


@pytest.fixture(scope="module")
def similar_texts():
    draw, texts = random.Random(1), [None, "", " \n", "ba", "BA", "ba be", "é" * 40]
    for size in (6, 30, 200, 900):
        base = words(draw, size)
        for edits in (0, 0, 1, 2, size // 40, size // 20, size // 10):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(size)] = "new"
            texts.append(" ".join(copy))
    return texts


def test_jaccard_components_equal_brute_force(spark, similar_texts):
    sets = []
    for text in similar_texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(table(spark, similar_texts)).collect()}
    assert got == {k: (len(s), component[k]) for k, s in enumerate(sets)}


def test_repeats_equal_brute_force(spark, similar_texts):
    draw = random.Random(2)
    shared = " ".join(words(draw, 60))
    texts = similar_texts + [" ".join(words(draw, 40)) + shared + " ".join(words(draw, 40)) for _ in range(5)] + ["ab" * 400]
    data, seen = [(t or "").encode() for t in texts], {}
    for k, text in enumerate(data):
        for start in range(len(text) - 199):
            seen.setdefault(text[start : start + 200], []).append((k, start))
    gone = [[False] * len(text) for text in data]
    for places in seen.values():
        for k, start in places if len(places) > 1 else ():
            gone[k][start : start + 200] = [True] * 200
    want = {k: bytes(b for b, cut in zip(text, gone[k], strict=True) if not cut) for k, text in enumerate(data)}
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(table(spark, texts)).collect()} == want


def test_mixing_stays_within_a_block_of_the_target(spark):
    sources = ["a"] * 400 + ["b"] * 200 + [None] * 100 + ["c"] * 70
    docs = table(spark, [""] * len(sources), source=sources, mix_position=["old"] * len(sources))
    rows = mixing.mix_sources(docs, {"a": 0.5, "b": 0.3, "c": 0.1}, block_rows=1).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sources))) and [r.mix_position for r in rows] == list(range(len(rows)))
    for source, share in (("a", 0.5), ("b", 0.3)):
        placed = 0
        for step, row in enumerate(rows[:20], 1):
            placed += row.source == source
            assert abs(placed - step * share) < 1 + step * 0.01
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_leaks_are_found_despite_changed_words(spark):
    draw = random.Random(3)
    item = words(draw, 30, "yo")
    changed = [w if k not in (4, 15, 26) else "other" for k, w in enumerate(item)]
    texts = [" ".join(words(draw, 50) + item + words(draw, 9)), " ".join(words(draw, 20) + changed), " ".join(words(draw, 90)), " ".join(item[:8]), None, ""]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.matched_words, r.at) for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {0: (7, 30, 50), 1: (7, 27, 20)}
    assert {r.doc_id for r in decontamination.remove_leaks(table(spark, texts), benchmark).collect()} == {2, 3, 4, 5}


def test_language_on_unseen_texts(spark):
    draw = random.Random(4)
    langs = [draw.choice(["xa", "yo"]) for _ in range(160)]
    docs = table(spark, [" ".join(words(draw, 40, lang)) for lang in langs], lang=langs)
    tagger = language.train_language_tagger(docs.where("doc_id < 120"))
    right = language.identify_language(docs.where("doc_id >= 120"), tagger).join(docs, "doc_id").where("lang = lang_pred").count()
    assert right >= 38
    odd = language.identify_language(table(spark, [None, "", "12 + 3"]), tagger).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    assert language.train_language_tagger(docs.limit(0)) is None


def test_toxicity_on_unseen_texts(spark):
    draw = random.Random(5)
    toxic = [k % 3 == 0 for k in range(300)]
    docs = table(spark, [" ".join(words(draw, 30) + (["grumk"] if bad else []) + words(draw, 5)) for bad in toxic])
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic) if k < 200], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).where("doc_id >= 200").collect()
    assert sum(r.predicted == toxic[r.doc_id] for r in scored) >= 98
    assert toxicity.train_toxicity(docs, labels.limit(0)) is None


def test_quality_rules_and_resampling_reject_symbol_noise(spark):
    draw = random.Random(6)
    noise = [k % 5 == 0 for k in range(100)]
    texts = [" ".join(w + "$#*%" * bad for w in words(draw, 150)) for bad in noise] + [None, "one two\none two"]
    docs = table(spark, texts, lang=["xa"] * len(texts))
    judged = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, quality_rules.language_references(docs.where("doc_id % 5 <> 0"))).collect()}
    assert all(judged[k].kept != bad for k, bad in enumerate(noise))
    assert (judged[100].n_words, judged[100].base_failed, judged[101].n_dup_lines, judged[101].word_chars) == (0, True, 1, 12)
    kept = {r.doc_id for r in importance_sampling.resample(docs, docs.where("doc_id % 5 in (1, 2)")).collect()}
    assert kept >= {k for k, bad in enumerate(noise) if not bad} and not kept & {k for k, bad in enumerate(noise) if bad}


def test_resampling_keeps_clean_texts_with_rare_strings(spark):
    draw = random.Random(8)
    # Made-up texts: noise, labelled clean ones, and unlabelled clean ones with made-up personal data.
    private = ["card 4111 1111 1111 1111", "from 203.0.113.77", "mail q.x_z77@example.org", "token 9fK2-xQ7w-ZZ81-pLm0"]
    texts = [" ".join(w + "$#*%" * (k % 20 == 0) for w in words(draw, 150)) + (f" {private[k // 20 % 4]}" if k % 20 == 15 else "") for k in range(400)]
    docs = table(spark, texts)
    kept = {r.doc_id for r in importance_sampling.resample(docs, docs.where("doc_id % 20 between 1 and 10")).collect()}
    assert kept == {k for k in range(400) if k % 20}


def test_personal_data_spans_and_masks(spark):
    texts = ["mail a.b@c.example, call +1 (555) 010-9999 or (555) 010-9999", "from 10.0.0.1 and 300.1.1.1, card 4111 1111 1111 1111", "On 2024-05-01 10:20:30 we met.", None]
    found = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert found[0].spans == "email:5:18,phone:25:42,phone:46:60"
    assert (found[0].n_phone, found[1].n_ip, found[1].n_card, found[2].spans, found[3].spans) == (1, 1, 1, "", "")
    masked = [r.text for r in personal_data.mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == "mail [email], call [phone] or [phone]" and masked[2:] == texts[2:]


def test_main_text_of_pages():
    page = """<html><body class="has-sidebar"><nav><a href="/">Home</a> menu</nav><div class="notice">We use cookies here.</div><div class="content">
        <h1>Title &amp; more</h1><p>First   <b>part</b><script>var p = "</p>";</script><div class="ad">Buy this</div><p>Second &lt;part&gt;.</div>
        <div id="comments"><p>A reader's comment that is longer than the whole article above it.</p></div><footer>Imprint</footer></body></html>"""
    assert html_text.extract_main_text(page) == "Title & more\nFirst part\nSecond <part>."
    assert [html_text.extract_main_text(odd) for odd in (None, "", "<p", "<nav>x</nav>", "plain")] == ["", "", "", "", "plain"]
