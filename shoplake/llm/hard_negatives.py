"""Hard-negative mining: rows of another label that score nearly as high as an anchor's positives.

Scores are exact inner products of whole-number components. Several rows are
scored by one multiplication per anchor component (Kronecker packing): each row's
components are biased to be non-negative and put into separate bit fields of one
wide number, and the fields of the product's sum are the rows' scores.

Anchors are taken in groups of bounded size. Every task compares a group with its
own part of the rows and passes on only its best finds, so neither rows nor
scores are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.vectors import finite_vectors

#: Anchors compared with all rows at once; bounds what is sent to every task (8 bytes for each component).
ANCHORS_AT_ONCE = 16_384
#: Bits of a double that hold whole numbers exactly: the wide number that fields are packed into.
EXACT_BITS = 53
#: Scaled components beyond this size count as this size, so that scores fit in 64 bits.
LARGEST_COMPONENT = 1 << 26
TILE = 1024
_NONE, _LAST = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of every anchor with every row, both matrices of whole numbers."""
    anchor_bias, row_bias = int(anchors.min(initial=0)), int(rows.min(initial=0))
    lifted, biased = anchors - anchor_bias, rows - row_bias
    width = max(1, (int(lifted.max(initial=0)) * int(biased.max(initial=0)) * rows.shape[1]).bit_length())
    fields = max(1, EXACT_BITS // width)
    kind = np.float64 if width <= EXACT_BITS else object
    packs = -(-len(rows) // fields)
    padded = np.zeros((packs * fields, rows.shape[1]), np.int64)
    padded[: len(rows)] = biased
    parts = padded.reshape(fields, packs, -1)
    packed = sum(parts[k].astype(kind) * (1 << k * width) for k in range(fields))
    sums = lifted.astype(kind) @ packed.T
    if kind is np.float64:
        sums = sums.astype(np.int64)
    scores = np.concatenate([(sums >> k * width) & ((1 << width) - 1) for k in range(fields)], 1)[:, : len(rows)]
    return (scores + row_bias * lifted.sum(1)[:, None] + anchor_bias * rows.sum(1)[None]).astype(np.int64)


class Leaders:
    """The best `size` rows of each group so far: higher scores first, ties by smaller id."""

    def __init__(self, groups: int, size: int):
        self.scores = np.full((groups, size), _NONE)
        self.ids = np.full((groups, size), _LAST)

    def enter(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        size, last = self.scores.shape[1], self.scores[groups, -1]
        better = (scores > last) | ((scores == last) & (ids < self.ids[groups, -1]))
        groups, scores, ids = groups[better], scores[better], ids[better]
        touched = np.unique(groups)
        groups = np.concatenate([np.repeat(touched, size), groups])
        scores, ids = np.concatenate([self.scores[touched].ravel(), scores]), np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, groups))
        groups, scores, ids = groups[order], scores[order], ids[order]
        rank = np.arange(len(groups)) - np.searchsorted(groups, groups)
        kept = rank < size
        self.scores[groups[kept], rank[kept]], self.ids[groups[kept], rank[kept]] = scores[kept], ids[kept]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        groups, places = np.nonzero(self.scores > _NONE)
        return groups, self.scores[groups, places], self.ids[groups, places]


def _grid(embeddings: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    matrix, whole = finite_vectors(embeddings)
    return np.clip(np.floor(np.where(np.isfinite(matrix), matrix, 0) * scale), -LARGEST_COMPONENT, LARGEST_COMPONENT).astype(np.int64), whole


def _tiles(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, scale: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of scores: some anchors, the scores of some rows with them, and the rows' ids and labels.

    The first blocks are small: they find leaders that later rows rarely beat.
    """
    rows_at_once = 64
    for batch in batches:
        matrix, whole = _grid(batch.column("embedding"), scale)
        ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        ids, labels, matrix = ids[whole], labels[whole], matrix[whole]
        shared = min(matrix.shape[1], anchors.shape[1])
        start = 0
        while start < len(ids):
            part = slice(start, start + rows_at_once)
            for first in range(0, len(anchors), TILE):
                tile = slice(first, first + TILE)
                yield tile, packed_products(anchors[tile, :shared], matrix[part, :shared]), ids[part], labels[part]
            start, rows_at_once = start + rows_at_once, min(2 * rows_at_once, TILE)


def _best(found: DataFrame, group: list[str], name: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _mine(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, scale: int, percent: tuple[int, int]) -> DataFrame:
    """Hard negatives of one group of anchors."""
    own = anchors.dropDuplicates(["vec_id"]).toArrow()
    matrix, whole = _grid(own.column("embedding").combine_chunks(), scale)
    ids, labels, matrix = own.column("vec_id").to_numpy()[whole], own.column("label").to_numpy()[whole], matrix[whole]
    context = rows.sparkSession.sparkContext
    sent = context.broadcast((ids, labels, matrix))

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchor_rows = sent.value
        best = Leaders(len(anchor_ids), positives)
        for tile, scores, row_ids, row_labels in _tiles(batches, anchor_rows, scale):
            wanted = (anchor_labels[tile, None] == row_labels) & (anchor_ids[tile, None] != row_ids) & (scores >= best.scores[tile, -1:])
            group, row = np.nonzero(wanted)
            best.enter(group + tile.start, scores[group, row], row_ids[row])
        group, score, other = best.found()
        yield pa.RecordBatch.from_pydict({"anchor": group, "positive_id": other, "score": score})

    found = _best(rows.mapInArrow(find_positives, "anchor long, positive_id long, score long"), ["anchor"], "positive_id", positives).toArrow()
    anchor, place = found.column("anchor").to_numpy(), found.column("rank").to_numpy() - 1
    positive_ids, positive_scores = np.zeros((len(ids), positives), np.int64), np.full((len(ids), positives), -1)
    positive_ids[anchor, place], positive_scores[anchor, place] = found.column("positive_id").to_numpy(), found.column("score").to_numpy()
    # Least and greatest allowed scores; where there is no positive, or it scores below zero, none is allowed.
    hundreds, rest = np.divmod(np.maximum(positive_scores, 0), 100)
    low, high = hundreds * percent[0] + -(-rest * percent[0] // 100), hundreds * percent[1] + rest * percent[1] // 100
    high = np.where(positive_scores < 0, low - 1, high)
    sent_positives = context.broadcast((positive_ids, positive_scores, low, high))

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchor_rows = sent.value
        positive_ids, positive_scores, low, high = sent_positives.value
        best = Leaders(len(anchor_ids) * positives, negatives)
        for tile, scores, row_ids, row_labels in _tiles(batches, anchor_rows, scale):
            worst = best.scores[:, -1].reshape(-1, positives)[tile]
            least = np.where(low[tile] <= high[tile], np.maximum(low[tile], worst), _LAST).min(1)
            allowed = (anchor_labels[tile, None] != row_labels) & (scores >= least[:, None]) & (scores <= high[tile].max(1)[:, None])
            group, row = np.nonzero(allowed)
            score, other, group = scores[group, row], row_ids[row], group + tile.start
            for k in range(positives):
                within = (score >= low[group, k]) & (score <= high[group, k])
                best.enter(group[within] * positives + k, score[within], other[within])
        group, score, other = best.found()
        anchor, k = group // positives, group % positives
        yield pa.RecordBatch.from_pydict({
            "anchor_id": anchor_ids[anchor], "positive_id": positive_ids[anchor, k], "negative_id": other, "positive_score": positive_scores[anchor, k], "score": score,
        })

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, score long"
    best = _best(rows.mapInArrow(find_negatives, schema), ["anchor_id", "positive_id"], "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, scale: int = 256, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """The hardest negatives of each anchor for each of its positives.

    `vectors` has vec_id, embedding and label; other columns are ignored. Each
    component becomes floor(scale * component). An anchor's positives are the
    `positives` rows of its own label with the highest scores, itself left out. For
    each, the result has the `negatives` highest-scoring rows of other labels whose
    score is between the two percentages of the positive's score: anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score. Ties go to the
    smaller vec_id. Rows with a null vec_id or label, or a vector that is null or has
    a null or non-finite component, take no part. A shorter vector counts as zero in
    the components it lacks. Of anchors that repeat a vec_id one is used; other
    repeated rows each take a place. Without anchors or rows the result is empty.
    """
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null")
    rows = rows.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"), is_anchor.alias("is_anchor"))
    anchors = rows.where("is_anchor").drop("is_anchor")
    groups = max(1, math.ceil(anchors.count() / ANCHORS_AT_ONCE))
    mined = []
    for group in range(groups):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group)
        mined.append(stored(_mine(rows.drop("is_anchor"), own, positives, negatives, scale, percent)))
    return reduce(DataFrame.union, mined)
