"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes, once forwards and once backwards,
and gives every position a probability for each language; a document's
probabilities are the mean over its letters. It is trained in NumPy by
backpropagation through time on a bounded sample of labelled texts, then every
whole text is labelled inside Spark tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text_arrays import TextSlice, map_texts, per_text

WINDOW = 64
HIDDEN = 10
BATCH_WINDOWS = 2048
UNDETERMINED = "und"
IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


class ByteTagger:
    """Two gated recurrent layers (one per direction) and a softmax at every byte."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights: dict[str, np.ndarray] = {}
        for side in "fb":
            self.weights[f"x{side}"] = rng.normal(0, 0.5, (256, 3 * hidden)).astype(np.float32)
            self.weights[f"h{side}"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, (2 * hidden, len(languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _run(self, data: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States after each byte; `data` is (time, windows). `keep` receives what the backward pass needs."""
        n, inputs, recur = self.hidden, self.weights[f"x{side}"], self.weights[f"h{side}"]
        state = np.zeros((data.shape[1], n), np.float32)
        states = np.empty((*data.shape, n), np.float32)
        for t in range(len(data)) if side == "f" else range(len(data) - 1, -1, -1):
            x, h = inputs[data[t]], state @ recur
            gates = np.tanh((x[:, : 2 * n] + h[:, : 2 * n]) * 0.5) * 0.5 + 0.5
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n :] + reset * h[:, 2 * n :])
            if keep is not None:
                keep.append((t, state, update, reset, new, h[:, 2 * n :]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def _softmax(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        n = self.hidden
        logits = forward @ self.weights["out"][:n] + backward @ self.weights["out"][n:] + self.weights["bias"]
        logits -= logits.max(-1, keepdims=True)
        np.exp(logits, out=logits)
        return logits / logits.sum(-1, keepdims=True)

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities of every position of (time, windows) bytes."""
        return self._softmax(self._run(data, "f"), self._run(data, "b"))

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over letters, by backpropagation through time."""
        n, kept = self.hidden, {"f": [], "b": []}
        states = {side: self._run(data, side, kept[side]) for side in "fb"}
        error = self._softmax(states["f"], states["b"])
        error[:, np.arange(data.shape[1]), labels] -= 1
        error *= (IS_LETTER[data] / max(1, IS_LETTER[data].sum()))[..., None]
        grads = {"bias": error.sum((0, 1)), "out": np.concatenate([np.einsum("tbn,tbk->nk", states[s], error) for s in "fb"])}
        for k, side in enumerate("fb"):
            recur, from_out = self.weights[f"h{side}"], error @ self.weights["out"][k * n : (k + 1) * n].T
            g_inputs, g_recur = np.zeros_like(self.weights[f"x{side}"]), np.zeros_like(recur)
            carried = np.zeros((data.shape[1], n), np.float32)
            for t, before, update, reset, new, candidate in reversed(kept[side]):
                d_state = carried + from_out[t]
                d_new = d_state * (1 - update) * (1 - new * new)
                d_update = d_state * (before - new) * update * (1 - update)
                d_reset = d_new * candidate * reset * (1 - reset)
                d_h = np.concatenate([d_update, d_reset, d_new * reset], 1)
                g_recur += before.T @ d_h
                np.add.at(g_inputs, data[t], np.concatenate([d_update, d_reset, d_new], 1))
                carried = d_state * update + d_h @ recur.T
            grads[f"x{side}"], grads[f"h{side}"] = g_inputs, g_recur
        return grads

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 96, rate: float = 0.02, seed: int = 0) -> None:
        """Train with Adam on (n, WINDOW) bytes; every language is drawn equally often."""
        rng = np.random.default_rng(seed)
        members = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            drawn = np.array([rng.choice(members[k]) for k in rng.integers(0, len(members), batch)])
            for k, g in self.gradients(windows[drawn].T, labels[drawn]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                scale = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                self.weights[k] -= (scale * first[k] / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions of every text's windows as (windows, WINDOW), which of them are real, and each window's text."""
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[text] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    return np.minimum(at, max(0, len(data) - 1)), at < offsets[text + 1][:, None], text


def train_language_tagger(docs: DataFrame, per_language: int = 128, excerpt: int = 2000) -> ByteTagger | None:
    """Train on at most `per_language` texts of each language, `excerpt` characters of each.

    `docs` has doc_id, text and lang. The sample holds one document per language
    and hash bucket, of any length; the excerpt begins at a place picked by a hash of
    doc_id. Rows without a letter or language are not learned from. None if nothing is left.
    """
    begin = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.lit(1), F.length("text") - excerpt + 1)).cast("int") + 1
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(per_language))
    sample = (
        docs.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
        .select("lang", bucket.alias("bucket"), "doc_id", F.substring("text", begin, F.lit(excerpt)).alias("text"))
        .groupBy("lang", "bucket").agg(F.min_by("text", F.struct(F.xxhash64("doc_id", F.lit(1)), "text")).alias("text"))
        .select("lang", "text").orderBy("lang", "text").collect()
    )
    if not sample:
        return None
    languages = sorted({row.lang for row in sample})
    raw = [row.text.encode() for row in sample]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in raw])])
    at, real, text = cut_windows(data, offsets)
    labels = np.array([languages.index(row.lang) for row in sample])[text]
    tagger = ByteTagger(languages)
    tagger.fit(np.where(real, data[at], ord(" ")).astype(np.uint8), labels)
    return tagger


def identify_language(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """Label every whole text: doc_id, lang_pred and score, the mean probability of lang_pred over the letters.

    A text that is null, empty or has no letter gets `und` and score 0, and so does
    every text if `tagger` is None. Repeated rows are labelled alike.
    """

    def label(part: TextSlice) -> dict:
        has_letter = pc.fill_null(pc.match_substring_regex(part.rows.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names, scores = np.full(len(has_letter), UNDETERMINED, object), np.zeros(len(has_letter))
        if tagger is not None and len(part.data):
            at, real, text = cut_windows(part.data, part.offsets)
            pooled = np.zeros((len(at), len(tagger.languages)))
            letters = np.zeros(len(at))
            for k in range(0, len(at), BATCH_WINDOWS):
                own = slice(k, k + BATCH_WINDOWS)
                data = np.where(real[own], part.data[at[own]], np.uint8(ord(" "))).T
                counted = IS_LETTER[data].astype(np.float32)
                pooled[own] = np.einsum("tbk,tb->bk", tagger.probabilities(data), counted)
                letters[own] = counted.sum(0)
            bounds = np.searchsorted(text, np.arange(len(has_letter) + 1))
            total = np.stack([per_text(column, bounds) for column in pooled.T], 1)
            total /= np.maximum(1, per_text(letters, bounds))[:, None]
            names = np.where(has_letter, np.array(tagger.languages, object)[total.argmax(1)], UNDETERMINED)
            scores = np.where(has_letter, np.clip(total.max(1), 0, 1), 0.0)
        return {"doc_id": part.rows.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": scores}

    return map_texts(docs.select("doc_id", "text"), label, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
