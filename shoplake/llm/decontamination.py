"""Benchmark decontamination with spaced-seed hashing.

A seed hashes four words that stand at the fixed distances of a mask, so a copied
passage is still hit when single words were replaced. Seeds of
the corpus are joined with seeds of the benchmark; around each hit the text and
the item are laid side by side and the best stretch of equal words decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these hits every stretch of seven or more equal words in which at most every fourth word differs.
MASKS = ((0, 1, 2, 4), (0, 3, 4, 5))
SEED_SPAN = 5
#: Items of fewer words count only as a whole.
WHOLE_BELOW = 9
BROADCAST_ROWS = 1_000_000


def _words(text: str) -> Column:
    """Lower-case words of letters and digits; null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _bound(value: Column, body) -> Column:
    """`body(value)` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _seeds(words: Column, masks: Sequence[Sequence[int]]) -> Column:
    """For each word that a mask can start at, one hash per mask."""
    span = min(SEED_SPAN, *(mask[-1] + 1 for mask in masks))
    starts = lambda count: F.when(count >= span, F.sequence(F.lit(0), count - span)).otherwise(F.array().cast("array<int>"))
    window = lambda all_words: lambda k: F.array(*(F.xxhash64(F.lit(n), *(F.get(all_words, k + at) for at in mask)) for n, mask in enumerate(masks)))
    return _bound(words, lambda all_words: F.transform(starts(F.size(all_words)), window(all_words)))


def _broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Send a table of at most BROADCAST_ROWS narrow rows to all executors; a larger one is left to a shuffled join."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, similarity: float = 0.75) -> DataFrame:
    """Benchmark passages in the corpus: doc_id, item_id, matched_words and at, the passage's first word in the text.

    `docs` has doc_id and text, `benchmark` item_id and text. A stretch counts when
    at least `similarity` of its words are equal to the item's, and it has
    `min_words` equal words or, for shorter items, that share of the item. Each
    pair of document and item is returned once, with its longest match. An item
    under nine words matches only where all its words follow each other. Null and
    empty texts and items match nothing.
    """
    items = benchmark.select("item_id", _words("text").alias("item_words")).where(F.size("item_words") > 0).distinct().checkpoint()
    size = F.size("item_words")
    short = sorted(row.n for row in items.where(size < SEED_SPAN).select(size.alias("n")).distinct().collect())
    masks = [*MASKS, *(tuple(range(n)) for n in short)]  # an item shorter than a seed is a seed itself
    own_mask = F.when(size < SEED_SPAN, F.array_position(F.lit(short) if short else F.array().cast("array<int>"), size) + len(MASKS) - 1)
    item_seeds = (
        items.select("item_id", own_mask.alias("own_mask"), F.posexplode(_seeds(F.col("item_words"), masks)).alias("item_at", "seeds"))
        .select("item_id", "item_at", "own_mask", F.posexplode("seeds").alias("mask", "seed"))
        .where((F.col("own_mask").isNull() & (F.col("mask") < len(MASKS))) | ((F.col("mask") == F.col("own_mask")) & (F.col("item_at") == 0)))
        .select("item_id", "item_at", "seed").distinct().checkpoint()
    )
    places = docs.select("doc_id", F.posexplode(_seeds(_words("text"), masks)).alias("doc_at", "seeds")).select("doc_id", "doc_at", F.explode("seeds").alias("seed"))
    hits = (
        places.join(_broadcast_if_small(item_seeds, item_seeds.count()), "seed")
        .select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct().checkpoint()
    )
    hit_docs = hits.select(F.col("doc_id").alias("hit_id")).distinct()
    texts = docs.select("doc_id", "text").join(_broadcast_if_small(hit_docs, hits.count()), F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_semi")
    sides = (
        texts.select("doc_id", _words("text").alias("doc_words"))
        .join(hits.withColumnRenamed("doc_id", "hit_id"), F.col("doc_id").eqNullSafe(F.col("hit_id"))).join(items, "item_id")
        # The stretch of the text beside the item; positions outside the text are null.
        .select("doc_id", "item_id", "item_words", "shift", F.expr("transform(item_words, (word, k) -> word <=> get(doc_words, shift + k))").alias("equal"))
    )
    # Best stretch: an equal word adds 1 - similarity, another takes similarity off; a total below zero starts anew.
    best = F.expr(
        f"""aggregate(equal, named_struct('k', 0, 'total', 0D, 'words', 0, 'start', 0, 'most', 0, 'most_start', 0),
            (s, same) -> transform(array(if(same, s.total + {1 - similarity}D, s.total - {similarity}D)), total -> named_struct(
                'k', s.k + 1,
                'total', if(total < 0, 0D, total),
                'words', if(total < 0, 0, s.words + int(same)),
                'start', if(total < 0, s.k + 1, s.start),
                'most', if(total >= 0, greatest(s.most, s.words + int(same)), s.most),
                'most_start', if(total >= 0 and s.words + int(same) > s.most, s.start, s.most_start)))[0])"""
    )
    needed = F.when(size < WHOLE_BELOW, size).otherwise(F.least(F.lit(min_words), F.ceil(size * similarity)))
    return (
        sides.select("doc_id", "item_id", "shift", "item_words", best.alias("best")).where(F.col("best.most") >= needed)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.col("best.most").alias("words"), (F.col("shift") + F.col("best.most_start")).alias("at"))).alias("match"))
        .select("doc_id", "item_id", F.col("match.words").alias("matched_words"), F.col("match.at").alias("at"))
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct().checkpoint()
    return docs.join(_broadcast_if_small(leaks, leaks.count()), docs["doc_id"].eqNullSafe(leaks["leaked_id"]), "left_anti")
