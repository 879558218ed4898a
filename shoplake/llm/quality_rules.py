"""Quality rules: text statistics and divergence from what a language usually looks like.

Two histograms describe a text: its characters by class and its words by the
common words of a language. References for each language come from counts over
the whole corpus. A text is rejected when even the nearest reference is farther
than a limit in Jensen-Shannon distance; short texts are not judged by
histograms they cannot fill.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text_arrays import IS_SPACE, TextSlice, Words, find_words, map_texts, mix, per_text, span_hashes, text_slices, window_hashes

WORD_BINS = 1 << 13
COMMON_WORDS = 40
REPEAT_WORDS = 8

# Character classes of a byte: white space, lower case, upper case, digit, sentence mark, other mark, part of a non-ASCII character.
CLASSES = 7
CLASS_OF = np.array(
    [
        0 if IS_SPACE[b] else 6 if b > 127 else 1 if chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 4 if chr(b) in ".,;:'\"-()" else 5
        for b in range(256)
    ],
    np.uint8,
)
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


class LanguageReference(NamedTuple):
    classes: np.ndarray  # share of each character class
    common: np.ndarray  # bins of the most frequent words
    words: np.ndarray  # share of each common bin, and last of all other words


def _class_counts(part: TextSlice) -> np.ndarray:
    kinds = CLASS_OF[part.data]
    return np.stack([per_text(kinds == k, part.offsets) for k in range(CLASSES)], 1)


def _word_bins(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(WORD_BINS)).astype(np.int64)


def language_references(docs: DataFrame) -> dict[str, LanguageReference]:
    """Histograms of every language in `docs` (text, lang), counted over all whole texts; rows without language are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES + WORD_BINS, np.int64))
        for batch in batches:
            for part in text_slices(batch):
                words, langs = find_words(part.data, part.offsets), part.rows.column("lang").to_pylist()
                classes, bins = _class_counts(part), _word_bins(words)
                for i, lang in enumerate(langs):
                    totals[lang][:CLASSES] += classes[i]
                    np.add.at(totals[lang], CLASSES + bins[words.bounds[i] : words.bounds[i + 1]], 1)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "bin": used, "n": total[used]})

    counted = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(count, "lang string, bin long, n long")
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES + WORD_BINS))
    for row in counted.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row.lang][row.bin] = row.n
    references = {}
    for lang, total in totals.items():
        classes, words = total[:CLASSES], total[CLASSES:]
        if words.sum() > 0:
            common = np.argsort(-words, kind="stable")[:COMMON_WORDS]
            shares = words[common] / words.sum()
            references[lang] = LanguageReference(classes / classes.sum(), common, np.append(shares, max(0.0, 1 - shares.sum())))
    return references


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of counts to one distribution; rows of zeros are at 0."""
    total = counts.sum(1, keepdims=True)
    p = counts / np.maximum(1, total)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip((left + right) / 2, 0, 1)), 0)


def text_statistics(part: TextSlice, words: Words) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each whole text."""
    offsets, data = part.offsets, part.data
    counts = np.diff(words.bounds)
    text_of_word = np.repeat(np.arange(len(counts)), counts)

    windows = window_hashes(words.hashes, REPEAT_WORDS)
    whole = np.flatnonzero(text_of_word[: len(windows)] == text_of_word[REPEAT_WORDS - 1 :]) if len(windows) else np.zeros(0, np.int64)
    keys = mix(windows[whole] + text_of_word[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, seen = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = whole[seen[which] > 1]
    edges = np.zeros(len(text_of_word) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + REPEAT_WORDS, -1)
    in_repeat = np.cumsum(edges[:-1]) > 0

    breaks = np.flatnonzero(data == ord("\n"))
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == ord("\n"))) if len(data) else line_ends
    has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    line_keys = mix(span_hashes(data, line_starts, line_ends) + line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.zeros(len(line_keys), bool)
    first[np.unique(line_keys, return_index=True)[1]] = True

    starts_character = (data & 0xC0) != 0x80
    return {
        "n_words": counts,
        "word_chars": per_text(starts_character & ~IS_SPACE[data], offsets),
        "n_symbols": per_text(IS_SYMBOL[data], offsets),
        "n_dup_lines": per_text(~first, np.searchsorted(line_text, np.arange(len(counts) + 1))),
        "n_repeat_words": per_text(in_repeat, words.bounds),
    }


def apply_quality_rules(
    docs: DataFrame,
    references: dict[str, LanguageReference],
    max_class_distance: float = 0.27,
    max_word_distance: float = 0.4,
    min_class_bytes: int = 400,
    min_common_words: int = 100,
) -> DataFrame:
    """Statistics and verdict of every whole text.

    base_failed marks texts under 20 words or with over 30 % of their words in
    repeated 8-word windows. kept is false for those and for texts farther than
    the limits from every language; the character histogram judges texts of
    `min_class_bytes`, the word histogram those of `min_common_words` words.
    A null or empty text has zero counts and fails; without references only the
    statistics judge. Repeated rows get equal verdicts.
    """

    def judge(part: TextSlice) -> dict:
        words = find_words(part.data, part.offsets)
        found = text_statistics(part, words)
        n_words = found["n_words"]
        failed = (n_words < 20) | (100 * found["n_repeat_words"] > 30 * n_words)
        class_distance, word_distance = np.zeros(len(n_words)), np.zeros(len(n_words))
        if references:
            classes, bins = _class_counts(part), _word_bins(words)
            by_class, by_word = [], []
            for reference in references.values():
                by_class.append(jensen_shannon(classes, reference.classes))
                column = np.full(WORD_BINS, COMMON_WORDS)
                column[reference.common] = np.arange(len(reference.common))
                of_word = column[bins]
                counts = np.stack([per_text(of_word == k, words.bounds) for k in (*range(len(reference.common)), COMMON_WORDS)], 1)
                by_word.append(jensen_shannon(counts, reference.words))
            class_distance, word_distance = np.min(by_class, 0), np.min(by_word, 0)
        odd = (class_distance > max_class_distance) & (np.diff(part.offsets) >= min_class_bytes)
        odd |= (word_distance > max_word_distance) & (n_words >= min_common_words)
        return {"doc_id": part.rows.column("doc_id"), **found, "base_failed": failed, "kept": ~failed & ~odd, "class_distance": class_distance, "word_distance": word_distance}

    return map_texts(
        docs.select("doc_id", "text"),
        judge,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean, class_distance double, word_distance double",
    )
