"""Removal of passages that occur more than once, found with enhanced suffix arrays.

Every stretch of MIN_BYTES bytes contains an anchor, the position whose next
GRAM bytes hash lowest, and equal stretches have it in the same place. Repeats
therefore meet when the surroundings of equal anchors are brought together.
Surroundings that occur twice in full are repeated as a whole. The distinct ones
of an anchor go into a suffix array with common-prefix lengths; a stack scan
over it gives the tree of common-prefix intervals, and each interval whose
suffixes have different bytes before them is a maximal repeat with all its
occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.text_arrays import TextSlice, map_texts, mix, span_hashes, text_slices

MIN_BYTES = 200
GRAM = 20
REACH = MIN_BYTES - GRAM  # how far before an anchor a stretch that contains it can begin
BROADCAST_ROWS = 1_000_000
#: Anchors with more distinct surroundings than this are compared stretch by stretch, over many tasks.
GROUP_LIMIT = 4096
ARRAY_BYTES = 1 << 20


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors and the text of each. Of equal hashes in a stretch the last counts."""
    count = len(data) - GRAM + 1
    starts = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b - MIN_BYTES + 1) for a, b in zip(offsets[:-1], offsets[1:], strict=True) if b - a >= MIN_BYTES)])
    if not len(starts):
        return starts, starts
    at = np.arange(count)
    keys = (span_hashes(data, at, at + GRAM) >> np.uint64(28) << np.uint64(28)) | (np.uint64((1 << 28) - 1) - at.astype(np.uint64) % np.uint64(1 << 28))
    width = REACH + 1
    blocks = np.full(-(-count // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:count] = keys
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(onward[starts], upto[starts + width - 1])
    first = np.concatenate([[True], least[1:] != least[:-1]])
    low = (np.uint64((1 << 28) - 1) - (least[first] & np.uint64((1 << 28) - 1))).astype(np.int64)
    found = np.unique(low + ((starts[first] - low + (1 << 28) - 1) >> 28 << 28))
    return found, np.searchsorted(offsets, found, "right") - 1


def anchor_rows(docs: DataFrame) -> DataFrame:
    """One row for each anchor: the hash of its bytes (anchor), of its surroundings (around), where those lie in the text,
    and how many bytes of them precede the anchor (lead)."""

    def locate(part: TextSlice) -> dict:
        found, text = anchors(part.data, part.offsets)
        begin, end = np.maximum(part.offsets[text], found - REACH), np.minimum(part.offsets[text + 1], found + MIN_BYTES)
        hashes = lambda a, b: span_hashes(part.data, a, b).view(np.int64)
        base = part.offsets[text]
        around = hashes(begin, end) + (found - begin)
        return {"anchor": hashes(found, found + GRAM), "around": around, "doc_id": part.rows.column("doc_id").to_numpy()[text], "begin": (begin - base).astype(np.int32), "end": (end - base).astype(np.int32), "lead": (found - begin).astype(np.int32)}

    return map_texts(docs.select("doc_id", "text"), locate, "anchor long, around long, doc_id long, begin int, end int, lead int")


def suffix_array(data: np.ndarray, ends: np.ndarray, starts: np.ndarray, stretches: np.ndarray, places: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes at `starts` in an order that keeps common prefixes together, and the common-prefix length of each with the one before.

    `ends` gives for every byte where its piece of text ends; no suffix goes beyond. `stretches` numbers the
    first `min_bytes` bytes of each suffix, and only suffixes with equal ones are compared. They also share the next of
    their `places` that is a multiple of `min_bytes`, so the few suffixes there, sorted by their bytes, give the order of all.
    """
    marks = np.flatnonzero(places % min_bytes == 0)
    text = data.tobytes()
    tails = [text[a:b] for a, b in zip(marks.tolist(), ends[marks].tolist(), strict=True)]
    ranks = np.zeros(len(data), np.int64)
    ranks[marks[sorted(range(len(marks)), key=tails.__getitem__)]] = np.arange(len(marks))
    rows = np.lexsort((ranks[starts + -places[starts] % min_bytes], stretches))
    order, left = starts[rows], ends[starts[rows]] - starts[rows]
    equal = np.flatnonzero(stretches[rows[1:]] == stretches[rows[:-1]]) + 1
    common = np.zeros(len(order), np.int64)
    common[equal] = min_bytes
    while len(equal):
        length = common[equal]
        equal = equal[length < np.minimum(left[equal], left[equal - 1])]
        equal = equal[data[order[equal] + common[equal]] == data[order[equal - 1] + common[equal]]]
        common[equal] += 1
    return order, common


def maximal_repeats(data: np.ndarray, bounds: np.ndarray, places: np.ndarray, min_bytes: int = MIN_BYTES) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all occurrences of every maximal repeat of at least `min_bytes` in the pieces of `data` between `bounds`.

    Occurrences of one repeat begin at equal `places`, numbers below 2**32 given for every byte, which count on within a piece.
    """
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(ends - np.arange(len(data)) >= min_bytes)
    if not len(starts):
        return
    stretches = np.unique(span_hashes(data, starts, starts + min_bytes) + mix(places[starts].astype(np.uint64)), return_inverse=True)[1]
    heads = np.zeros(len(data) + 1, bool)
    heads[bounds] = True
    before = np.where(heads[starts], -1 - starts, data[starts - 1].astype(np.int64))  # the begin of a piece differs from everything
    # Equal stretches after equal bytes continue a longer repeat. A maximal one begins only where those bytes differ.
    sample = np.zeros(len(starts), np.int64)
    sample[stretches] = before
    varied = np.zeros(len(starts), bool)
    varied[stretches[before != sample[stretches]]] = True
    begins = varied[stretches]
    order, common = suffix_array(data, ends, starts[begins], stretches[begins], places, min_bytes)
    before = np.where(heads[order], -1 - order, data[order - 1].astype(np.int64))
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    long = common >= min_bytes
    edges = np.flatnonzero(np.diff(np.concatenate([[False], long, [False]]).astype(np.int8)))
    for first, last in zip(edges[::2] - 1, edges[1::2], strict=True):  # suffixes first to last - 1 share min_bytes
        stack: list[tuple[int, int]] = []  # length and first suffix of the open intervals
        for k in range(first + 1, last + 1):
            length, begin = (int(common[k]) if k < last else 0), k - 1
            while stack and stack[-1][0] > length:
                deep, begin = stack.pop()
                if changes[k - 1] != changes[begin]:
                    yield deep, order[begin:k]
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, begin))


def shared_runs(data: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all bytes in a stretch of MIN_BYTES whose hash occurs twice at equal `places`, and where their runs begin and end.

    Every repeat lies within such runs, so the suffix array needs no other bytes.
    """
    starts = np.flatnonzero(np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)) >= MIN_BYTES)
    keys = span_hashes(data, starts, starts + MIN_BYTES) + mix(places[starts].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = starts[np.concatenate([order[1:][same], order[:-1][same]])]
    begins, edges = np.zeros(len(data) + 1, np.int64), np.zeros(len(data) + 1, np.int64)
    begins[twice] = 1
    edges[MIN_BYTES:] = begins[:-MIN_BYTES]
    kept = np.flatnonzero(np.cumsum(begins - edges) > 0)
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    breaks = np.flatnonzero(first[kept[1:]] | (np.diff(kept) > 1)) + 1
    return kept, np.concatenate([[0], breaks, [len(kept)]]) if len(kept) else np.zeros(1, np.int64)


def repeated_parts(surroundings: DataFrame) -> DataFrame:
    """Parts (from_byte, to_byte) of each distinct surrounding (anchor, around, lead, bytes) that also occur in another of the same anchor."""

    def scan(rows: pa.Table) -> pa.RecordBatch:
        pieces = [x.as_py() for x in rows.column("bytes")]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in pieces])])
        edges = np.zeros(bounds[-1] + 1, np.int64)
        # Pieces are laid side by side at their anchor: neighbouring pieces of one text overlap, and a byte is no repeat of itself.
        group = np.unique(rows.column("anchor").to_numpy(), return_inverse=True)[1]
        places = np.arange(bounds[-1]) + np.repeat(group * 4 * MIN_BYTES + 2 * MIN_BYTES - bounds[:-1] - rows.column("lead").to_numpy(), np.diff(bounds))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        kept, runs = shared_runs(data, bounds, places)
        for length, occurrences in maximal_repeats(data[kept], runs, places[kept]):
            np.add.at(edges, kept[occurrences], 1)
            np.add.at(edges, kept[occurrences] + length, -1)
        covered = np.cumsum(edges[:-1]) > 0
        apart = np.concatenate([[True], covered[1:] != covered[:-1], [True]])
        apart[bounds] = True
        begins, stops = np.flatnonzero(covered & apart[:-1]), np.flatnonzero(covered & apart[1:]) + 1
        piece = np.searchsorted(bounds, begins, "right") - 1
        pick = lambda name: rows.column(name).to_numpy()[piece]
        return pa.RecordBatch.from_pydict({"anchor": pick("anchor"), "around": pick("around"), "from_byte": (begins - bounds[piece]).astype(np.int32), "to_byte": (stops - bounds[piece]).astype(np.int32)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("anchor").to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1 if len(keys) else keys[:0]
            if held and len(keys) and held[-1].column("anchor")[-1].as_py() != keys[0] and sum(x.nbytes for x in held) > ARRAY_BYTES:
                yield scan(pa.Table.from_batches(held))
                held = []
            begin = 0
            for cut in cuts:
                if sum(x.nbytes for x in held) + (cut - begin) * 2 * MIN_BYTES > ARRAY_BYTES:
                    yield scan(pa.Table.from_batches([*held, batch.slice(begin, cut - begin)]))
                    held, begin = [], cut
            held.append(batch.slice(begin))
        if held:
            yield scan(pa.Table.from_batches(held))

    return surroundings.select("anchor", "around", "lead", "bytes").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "anchor long, around long, from_byte int, to_byte int")


def repeated_stretches(surroundings: DataFrame) -> DataFrame:
    """The same parts for anchors with very many surroundings: equal stretches of MIN_BYTES meet by hash, each in a group of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = batch.slice(start, 1024)
                pieces = rows.column("bytes").to_pylist()
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in pieces])])
                begins = np.concatenate([np.arange(a, b - MIN_BYTES + 1) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
                piece = np.searchsorted(bounds, begins, "right") - 1
                places = mix(rows.column("anchor").to_numpy().view(np.uint64))[piece] + (begins - bounds[piece] - rows.column("lead").to_numpy()[piece]).astype(np.uint64)
                hashes = mix(span_hashes(np.frombuffer(b"".join(pieces), np.uint8), begins, begins + MIN_BYTES) + mix(places))
                yield pa.RecordBatch.from_pydict({"stretch": hashes.view(np.int64), "anchor": rows.column("anchor").to_numpy()[piece], "around": rows.column("around").to_numpy()[piece], "from_byte": (begins - bounds[piece]).astype(np.int32)})

    stretches = surroundings.select("anchor", "around", "lead", "bytes").mapInArrow(cut, "stretch long, anchor long, around long, from_byte int")
    twice = stretches.groupBy(F.col("stretch").alias("repeated")).agg(F.count("*").alias("n")).where("n > 1")
    return stretches.join(twice, F.col("stretch") == F.col("repeated")).select("anchor", "around", "from_byte", (F.col("from_byte") + MIN_BYTES).alias("to_byte"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id and spans, the byte ranges (begin, end) of its text that repeats cover; they may overlap."""
    found = stored(anchor_rows(docs.where("doc_id is not null")))  # hashing all texts costs more than reading their anchors twice
    groups = found.groupBy(F.col("anchor").alias("of_anchor")).agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("mixed")).where("n > 1").drop("n")
    shared = stored(found.join(groups, F.col("anchor") == F.col("of_anchor")).drop("of_anchor"))
    # Most anchors have the same surroundings everywhere; only the others need a closer look.
    mixed = shared.where("mixed")
    kinds = mixed.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "begin", "end", "lead")).alias("place"))
    sizes = kinds.groupBy(F.col("anchor").alias("of_anchor")).agg(F.count("*").alias("kinds"))
    kinds = stored(kinds.join(sizes, F.col("anchor") == F.col("of_anchor")).drop("of_anchor"))

    whole = kinds.where("n > 1").select(F.col("anchor").alias("of_anchor"), F.col("around").alias("of_around"))
    spans = shared.where("not mixed").select("doc_id", "begin", "end").union(
        mixed.join(whole, (F.col("anchor") == F.col("of_anchor")) & (F.col("around") == F.col("of_around"))).select("doc_id", "begin", "end")
    )

    wanted = kinds.select("anchor", "around", "n", "kinds", F.col("place.doc_id").alias("place_id"), F.col("place.begin").alias("begin"), F.col("place.end").alias("end"), F.col("place.lead").alias("lead"))
    by_text = wanted.groupBy("place_id").agg(F.collect_list(F.struct("anchor", "around", "n", "kinds", "begin", "end", "lead")).alias("places"))
    by_text = F.broadcast(by_text) if wanted.count() <= BROADCAST_ROWS // 20 else by_text
    surroundings = stored(
        docs.select("doc_id", F.col("text").cast("binary").alias("raw")).join(by_text, F.col("doc_id") == F.col("place_id"))
        .select("raw", F.explode("places").alias("place"))
        .select("place.anchor", "place.around", "place.kinds", "place.lead", F.expr("substring(raw, place.begin + 1, place.end - place.begin)").alias("bytes")),
        compression="zstd",
    )
    parts = repeated_parts(surroundings.where(F.col("kinds") <= GROUP_LIMIT)).union(repeated_stretches(surroundings.where(F.col("kinds") > GROUP_LIMIT)))
    single = wanted.where("n = 1").select(F.col("anchor").alias("of_anchor"), F.col("around").alias("of_around"), F.col("place_id").alias("doc_id"), F.col("begin").alias("offset"))
    in_part = parts.join(single, (F.col("anchor") == F.col("of_anchor")) & (F.col("around") == F.col("of_around")))
    spans = spans.union(in_part.select("doc_id", F.col("offset") + F.col("from_byte"), F.col("offset") + F.col("to_byte")))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the bytes that a stretch of MIN_BYTES bytes covers which also begins elsewhere, in any text.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept, the
    remaining bytes. `docs` has a whole-number doc_id, unique, and text; null is an
    empty text. All copies of a repeat go, the first one too. A repeated row is
    another occurrence; a row without doc_id takes no part and keeps its bytes.
    """
    spans = repeated_spans(docs).withColumnRenamed("doc_id", "span_id")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = {"doc_id": part.rows.column("doc_id"), "n_bytes": np.diff(part.offsets), "n_removed": [], "n_spans": [], "kept": []}
                for k, spans in enumerate(part.rows.column("spans")):
                    data = part.data[part.offsets[k] : part.offsets[k + 1]]
                    edges = np.zeros(len(data) + 1, np.int64)
                    if spans.is_valid:
                        np.add.at(edges, np.minimum(spans.values.field("begin").to_numpy(), len(data)), 1)
                        np.add.at(edges, np.minimum(spans.values.field("end").to_numpy(), len(data)), -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    rows["n_removed"].append(int(gone.sum()))
                    rows["n_spans"].append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                    rows["kept"].append(data[~gone].tobytes())
                yield pa.RecordBatch.from_pydict(rows)

    joined = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("span_id"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


