"""Toxicity scores from a factorization machine over hashed terms.

Besides one weight per term the machine learns a short vector per term; the dot
product of two vectors is the weight of seeing both terms in one text, so an
insult together with a group's name can count more than the two alone. It is
trained on a bounded sample of labelled texts and then reads every whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text_arrays import LOWER_ASCII, TextSlice, find_words, map_texts, per_text, span_hashes

TERM_BINS = 1 << 20
STEM_BYTES = 5
IS_BREAK = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


class FactorizationMachine(NamedTuple):
    """Scores 1 / (1 + exp(-(bias + linear + pairs))) over the selected term bins."""

    column_of_bin: np.ndarray  # -1 for bins without weight
    linear: np.ndarray
    factors: np.ndarray
    bias: float

    def logits(self, sums: np.ndarray, vectors: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return self.bias + sums + 0.5 * (vectors**2 - squares).sum(1)


def _terms(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text number and term bin of each word (lower case, letters only) and of each word's first letters, without repeats."""
    data = LOWER_ASCII[part.data]
    words = find_words(data, part.offsets, IS_BREAK)
    stems = span_hashes(data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)) + np.uint64(1)
    text = np.repeat(np.arange(len(part.offsets) - 1), np.diff(words.bounds))
    bins = np.concatenate([words.hashes, stems]) % np.uint64(TERM_BINS)
    pairs = np.unique(np.concatenate([text, text]) * TERM_BINS + bins.astype(np.int64))
    return pairs // TERM_BINS, pairs % TERM_BINS


def _fit(matrix: np.ndarray, labels: np.ndarray, rank: int, steps: int, seed: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Linear weights, factors and bias that minimise the regularised logistic loss (Adam)."""
    rng = np.random.default_rng(seed)
    weights = [np.zeros((matrix.shape[1], 1), np.float32), rng.normal(0, 0.02, (matrix.shape[1], rank)).astype(np.float32), np.zeros((1, 1), np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        drawn = rng.integers(0, len(matrix), 256)
        x, y = matrix[drawn], labels[drawn]
        linear, factors, bias = weights
        vectors = x @ factors
        logits = bias[0, 0] + (x @ linear)[:, 0] + 0.5 * (vectors**2 - x @ factors**2).sum(1)
        error = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y))[:, None]
        grads = [x.T @ error + 1e-4 * linear, x.T @ (error * vectors) - factors * (x.T @ error) + 1e-4 * factors, error.sum(keepdims=True)]
        for i, g in enumerate(grads):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.01 * (g * g - second[i])
            weights[i] = weights[i] - (0.02 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights[0][:, 0], weights[1], float(weights[2][0, 0])


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2500, terms: int = 2048, rank: int = 4, steps: int = 300) -> FactorizationMachine | None:
    """Train on at most `per_class` toxic and `per_class` other texts, drawn by a hash of doc_id.

    `docs` has doc_id and text, `labels` doc_id and toxic (0, 1 or null). The
    `terms` bins that tell the classes apart best get weights. None if either class has no text.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")  # at most 2 * per_class short rows

    def terms_of(part: TextSlice) -> dict:
        text, bins = _terms(part)
        cuts = np.searchsorted(text, np.arange(1, len(part.rows)))
        return {"toxic": part.rows.column("toxic"), "bins": [x.astype(np.int32) for x in np.split(bins, cuts)]}

    rows = map_texts(chosen.select("text", "toxic"), terms_of, "toxic int, bins array<int>").toArrow()
    target = rows.column("toxic").to_numpy()
    if len(set(target)) < 2:
        return None
    bins = rows.column("bins").combine_chunks()
    owner = np.repeat(np.arange(len(target)), np.diff(bins.offsets.to_numpy()))
    bins = bins.flatten().to_numpy()
    toxic = np.bincount(bins, target[owner], TERM_BINS)
    seen = np.bincount(bins, minlength=TERM_BINS)
    expected = seen * target.mean()
    surprise = np.where(seen >= 3, np.abs(toxic - expected) / np.sqrt(expected + 1), 0)
    selected = np.argsort(-surprise, kind="stable")[: min(terms, int((surprise > 3).sum()))]  # chance alone seldom reaches three deviations
    column = np.full(TERM_BINS, -1, np.int32)
    column[selected] = np.arange(len(selected))
    matrix = np.zeros((len(target), len(selected)), np.float32)
    used = column[bins] >= 0
    matrix[owner[used], column[bins[used]]] = 1
    linear, factors, bias = _fit(matrix, target.astype(np.float32), rank, steps, seed=0)
    # The sample draws the classes evenly; move the bias to the share of toxic labels.
    bias += float(np.log(totals[1] / totals[0]) - np.log(target.mean() / (1 - target.mean())))
    return FactorizationMachine(column, linear, factors, bias)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine | None) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 if score is at least 0.5).

    A null or empty text has no terms and gets the score of the bias alone;
    without a machine every score is 0. Repeated rows get equal scores.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(machine)  # a fixed number of bins

    def score(part: TextSlice) -> dict:
        model = shared.value
        scores = np.zeros(len(part.rows))
        if model is not None:
            text, bins = _terms(part)
            column = model.column_of_bin[bins]
            text, column = text[column >= 0], column[column >= 0]
            bounds = np.searchsorted(text, np.arange(len(part.rows) + 1))
            factors = model.factors[column].astype(np.float64)
            vectors = np.stack([per_text(f, bounds) for f in factors.T], 1)
            squares = np.stack([per_text(f**2, bounds) for f in factors.T], 1)
            logits = model.logits(per_text(model.linear[column], bounds), vectors, squares)
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        return {"doc_id": part.rows.column("doc_id"), "score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return map_texts(docs.select("doc_id", "text"), score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
