"""Vectorised work on the texts of an Arrow batch: byte slices, words, hashes.

Spark deals the documents out; inside a task these helpers read the UTF-8 bytes
of many texts at once as NumPy arrays. Words are runs of bytes other than space
and the controls 0x09 to 0x0D, which are single bytes in UTF-8, so no text has
to be decoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 21

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class TextSlice(NamedTuple):
    """Some consecutive rows of a batch with the bytes of their texts."""

    rows: pa.RecordBatch
    data: np.ndarray  # uint8, all texts one after another
    offsets: np.ndarray  # int64, one more than rows


class Words(NamedTuple):
    """Words of a text slice: byte bounds, hashes, and where each text's words start."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a batch into slices of about `limit` bytes of text; a longer text is a slice of its own. Null is empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first : last + 1]
        yield TextSlice(batch.slice(first, last - first), data[own[0] : own[-1]], own - own[0])
        first = last


def map_texts(docs: DataFrame, compute: Callable[[TextSlice], dict], schema: str) -> DataFrame:
    """Apply `compute` to every text slice; it returns the columns of `schema` as arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_pydict(compute(part))

    return docs.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, decide: Callable[[TextSlice], np.ndarray]) -> DataFrame:
    """Keep the rows for which `decide` returns true, with all their columns and without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.rows.filter(pa.array(decide(part)))

    return docs.mapInArrow(run, docs.schema)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= SLICE_BYTES + 1:
            _powers[base] = table
    return table


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE) -> Words:
    """Words of each text, with their hashes; `breaks` tells which byte values separate words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    begins = inside[1:] & ~inside[:-1]
    stops = ~inside[1:] & inside[:-1]
    cuts = offsets[1:-1]
    within = cuts[inside[cuts] & inside[cuts + 1]]  # one text ends and the next begins without a space
    begins[within] = stops[within] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive hashes, by the position of its first."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` between consecutive bounds; an empty range gives zero."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
