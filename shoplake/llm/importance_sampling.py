"""Quality classifier by importance resampling.

Two generative models over hashed n-grams, one of good texts and one of the raw
corpus, give every text an importance weight: how much likelier it is among good
texts. Gumbel noise on the log weights and a cut at the k-th largest value draw
k texts without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text_arrays import TextSlice, filter_texts, find_words, map_texts, per_text, text_slices

NGRAM_BINS = 1 << 14
#: After the bins of byte trigrams, two for word bigrams: the word differs from the one before it, or repeats it.
DIFFERENT, REPEATED = NGRAM_BINS, NGRAM_BINS + 1
#: Occurrences added to the found and to the expected count of every bin; what is rarer among good texts proves nothing.
PRIOR_COUNT = 20


def _ngrams(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bin of the byte trigram at each position with the range of each text, and whether each word repeats the last with the range of each text."""
    data = part.data.astype(np.uint32)
    keys = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) if len(data) > 2 else data[:0]
    keys ^= keys >> np.uint32(15)
    trigrams = ((keys * np.uint32(0x2C1B3C6D)) >> np.uint32(18)).astype(np.int64)
    starts, ends = part.offsets[:-1], np.maximum(part.offsets[:-1], part.offsets[1:] - 2)
    words = find_words(part.data, part.offsets)
    repeats = np.zeros(len(words.hashes), bool)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    firsts = words.bounds[:-1][np.diff(words.bounds) > 0]
    repeats[firsts] = False
    return trigrams, np.stack([starts, ends], 1), repeats, words.bounds


def _range_sums(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[np.minimum(ranges[:, 1], len(values))] - sums[np.minimum(ranges[:, 0], len(values))]


def fit_importance(docs: DataFrame, good_ids: DataFrame, max_good: int = 20_000) -> np.ndarray:
    """Log ratio of good to raw probability of every n-gram bin.

    The raw model counts all whole texts of `docs` (doc_id, text). The good model
    counts those named in `good_ids`, at most `max_good`, drawn by a hash of
    doc_id. Without good texts all ratios are 0.
    """
    good = good_ids.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_good).withColumn("good", F.lit(True))
    marked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, NGRAM_BINS + 2), np.int64)
        for batch in batches:
            for part in text_slices(batch):
                trigrams, ranges, repeats, bounds = _ngrams(part)
                is_good = part.rows.column("good").to_numpy(zero_copy_only=False)
                of_byte, of_word = np.repeat(is_good, np.diff(part.offsets))[: len(trigrams)], np.repeat(is_good, np.diff(bounds))
                within = np.zeros(len(trigrams) + 1, np.int64)
                np.add.at(within, np.minimum(ranges, len(trigrams)), [1, -1])
                within = np.cumsum(within[:-1]) > 0
                for row, byte, word in ((0, within, slice(None)), (1, within & of_byte, of_word)):
                    totals[row, :NGRAM_BINS] += np.bincount(trigrams[byte], minlength=NGRAM_BINS)
                    totals[row, NGRAM_BINS:] += np.bincount(repeats[word].astype(np.int64), minlength=2)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_pydict({"bin": used, "raw": totals[0, used], "good": totals[1, used]})

    counts = np.zeros((2, NGRAM_BINS + 2))
    for row in marked.mapInArrow(count, "bin long, raw long, good long").groupBy("bin").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).collect():
        counts[:, row.bin] = row.raw, row.good
    if not counts[1].sum():
        return np.zeros(NGRAM_BINS + 2)
    ratios = []
    for own in (slice(0, NGRAM_BINS), slice(NGRAM_BINS, None)):
        raw, good = counts[0, own], counts[1, own]
        expected = good.sum() * raw / max(1, raw.sum())
        # A bin that the good texts could hardly have shown stays near a ratio of one, so a rare string says little about its text.
        ratios.append(np.log((good + PRIOR_COUNT) / (expected + PRIOR_COUNT)))
    return np.concatenate(ratios)


def _log_weights(part: TextSlice, ratios: np.ndarray) -> np.ndarray:
    trigrams, ranges, repeats, bounds = _ngrams(part)
    return _range_sums(ratios[trigrams], ranges) + per_text(ratios[NGRAM_BINS:][repeats.astype(np.int64)], bounds)


def _gumbel(part: TextSlice) -> np.ndarray:
    """Gumbel noise fixed by the text's id, so a task that runs again draws the same."""
    uniform = (part.rows.column("noise_key").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) >> np.uint64(11)).astype(np.float64)
    return -np.log(-np.log((uniform + 0.5) / 2.0**53))


def importance_weights(docs: DataFrame, ratios: np.ndarray, seed: int = 0) -> DataFrame:
    """doc_id, log_weight and perturbed (log_weight plus Gumbel noise) of every whole text; null and empty texts weigh 1."""

    def weigh(part: TextSlice) -> dict:
        weights = _log_weights(part, ratios)
        return {"doc_id": part.rows.column("doc_id"), "log_weight": weights, "perturbed": weights + _gumbel(part)}

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("noise_key"))
    return map_texts(keyed, weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, log_weight double, perturbed double")


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 1024) -> float:
    """The k-th largest value of a numeric column, found by counting ever narrower bins; minus infinity if there are fewer rows."""
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= n:
        return float("-inf")
    if k <= 0:
        return float("inf")
    above = 0
    while high > low:
        width = (high - low) / bins
        inside = values.where(F.col(column).between(low, high))
        nth = F.least(F.lit(bins - 1), F.floor((F.col(column) - low) / width))
        counts = inside.groupBy(nth.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for row in counts:
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
    return low


def resampling_threshold(weights: DataFrame, doubt: float = 25.0) -> float:
    """Cut on `perturbed` that keeps as many texts as the corpus holds of good ones.

    That number is the sum of all weights, each counted as 1 at most. Neighbouring
    n-grams overlap and so repeat each other's evidence; `doubt` is how much log
    weight against a text is put down to that, so a clean text with one rare
    passage still counts as good.
    """
    expected = weights.agg(F.sum(F.exp(F.least(F.lit(0.0), F.col("log_weight") + doubt)))).first()[0] or 0.0
    return kth_largest(weights, "perturbed", round(expected))


def resample(docs: DataFrame, good_ids: DataFrame, seed: int = 0) -> DataFrame:
    """The texts drawn by importance resampling, with all their columns.

    The draw is repeatable. Texts with equal ids and contents stay or go
    together. An empty corpus gives an empty result; without good texts all stay.
    """
    ratios = fit_importance(docs, good_ids)
    cut = resampling_threshold(importance_weights(docs, ratios, seed).checkpoint())
    key = next(name for name in ("noise_key", *(f"noise_key_{k}" for k in range(len(docs.columns) + 1))) if name not in docs.columns)

    def drawn(part: TextSlice) -> np.ndarray:
        keyed = part._replace(rows=part.rows.select([key]).rename_columns(["noise_key"]))
        return _log_weights(part, ratios) + _gumbel(keyed) >= cut

    return filter_texts(docs.withColumn(key, F.xxhash64("doc_id", F.lit(seed))), drawn).drop(key)
