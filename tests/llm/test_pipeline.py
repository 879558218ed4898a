"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_texts_stay(spark, scratch):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    draw = random.Random(5)
    text = lambda size: " ".join("".join(draw.choices("ba be bi do du ka ki lo".split(), k=draw.randint(1, 4))) for _ in range(size))
    item = text(30)
    texts = [text(150) for _ in range(200)]
    texts[10] = texts[3] + " more"  # a near copy
    texts[20] += f" {item} " + text(5)  # holds a benchmark item
    texts[30] += " mail a.b@c.example"  # made-up address
    texts[40] = " ".join("$#*%" + word for word in texts[40].split())  # noise
    rows = [(k, t, "xa", ["a", "b", None][k % 3], len(t)) for k, t in enumerate(texts)] + [(900, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(200) if k % 2 and k != 40], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, scratch).collect()}
    assert set(range(200)) - set(kept) == {10, 20, 40}
    assert kept[30].text.endswith("mail [email]") and kept[30].n_chars == len(kept[30].text)
    assert len({row.mix_position for row in kept.values()}) == len(kept)
