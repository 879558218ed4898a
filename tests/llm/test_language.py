"""Languages whose texts are all short, or begin in another language."""

from __future__ import annotations

from shoplake.llm import language


def test_short_texts_and_late_parts_are_learned_from(spark):
    # Made-up lines and texts; those in "en" begin with a long row of digits.
    lines = ["今天天气很好", "我们去公园吧", "你吃饭了吗", "明天见"]
    texts = [(k, lines[k % 4], "zh") for k in range(60)] + [(k, "0 " * 1500 + "the cat sat on the mat and looked at the moon " * 200, "en") for k in range(60, 120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    tagger = language.train_language_tagger(docs)
    assert tagger.languages == ["en", "zh"]
    unseen = spark.createDataFrame([(1, "今天我们去吃饭"), (2, "the moon and the cat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_language(unseen, tagger).collect()} == {1: "zh", 2: "en"}
