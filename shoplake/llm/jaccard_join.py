"""N-gram Jaccard join: which texts share three quarters of their word shingles.

The join is exact and compares few pairs:

1. Texts with equal shingle sets are joined first; one of each takes part further.
2. Two linked texts share one of the rarest quarter of either's shingles, whatever
   order of rarity is used. Texts with such a shingle in common form a region; no link
   leaves all regions. Boilerplate is frequent, so it seldom makes one.
3. The few texts of a small region are compared directly.
4. Large regions with the same first text, as many near copies have, form a crowd. Jaccard
   distance is a metric, so pivots divide a crowd too large for one task into Voronoi
   cells, and the triangle inequality tells which texts near a boundary to copy into a
   further cell. Cells are divided again until each fits, and joined exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.storage import stored
from shoplake.llm.text_arrays import LOWER_ASCII, TextSlice, find_words, map_texts, mix, text_slices, window_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
RADIUS = 1 - SIMILAR_PERCENT / 100

#: Counters of frequent shingles by hash, from which the order of rarity follows; a power of two.
COUNTERS = 1 << 25
#: Ranges of hashes that are counted apart; the first byte of a hash tells its range.
HASH_RANGES = 256
#: Texts of a region that are compared pair by pair; larger regions become crowds.
SMALL_REGION = 8
#: Shingles of the texts that one task joins in memory.
CELL_SHINGLES = 1 << 20
PIVOTS = 8
#: Ranges of hashes whose counts bound what two sets can share.
BUCKETS = 512
BROADCAST_ROWS = 1_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles: five words, or all words of a shorter text; none without words."""
    words = find_words(LOWER_ASCII[data], offsets)
    windows = window_hashes(words.hashes, SHINGLE_WORDS)
    sets = []
    for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if 0 < last - first < SHINGLE_WORDS:
            sets.append(window_hashes(words.hashes[first:last], last - first))
        else:
            sets.append(np.unique(windows[first : max(first, last - SHINGLE_WORDS + 1)]))
    return sets


def is_similar(shared: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    return 100 * shared >= SIMILAR_PERCENT * (sizes + other_sizes - shared)


def set_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and a 128-bit fingerprint of the shingle set (set_a, set_b)."""

    def sign(part: TextSlice) -> dict:
        sets = shingle_sets(part.data, part.offsets)
        marks = np.array([(own.sum(dtype=np.uint64), mix(own + np.uint64(len(own))).sum(dtype=np.uint64)) for own in sets], np.uint64).reshape(-1, 2)
        return {
            "doc_id": part.rows.column("doc_id"), "n_shingles": np.array([len(own) for own in sets], np.int64),
            "set_a": np.ascontiguousarray(marks[:, 0]).view(np.int64), "set_b": np.ascontiguousarray(marks[:, 1]).view(np.int64),
        }

    return map_texts(docs.select("doc_id", "text"), sign, "doc_id long, n_shingles long, set_a long, set_b long")


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Frequency class of each counter: the logarithm of how many texts have its most frequent shingle, 0 if few do.

    Every shingle is counted by itself before counters are filled. However many rare shingles
    the texts hold, they leave the counters empty and stay apart from frequent ones.
    """
    size = COUNTERS // HASH_RANGES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes = np.sort(np.concatenate(shingle_sets(part.data, part.offsets)))
                bounds = np.searchsorted(hashes, np.arange(1, HASH_RANGES, dtype=np.uint64) << np.uint64(56))
                parts = np.split((hashes >> np.uint64(24)).astype(np.uint32), bounds)  # the 32 bits below those that tell the range
                yield pa.RecordBatch.from_pydict({"range": np.arange(HASH_RANGES), "hashes": [own.tobytes() for own in parts]})

    def classify(table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(np.concatenate([np.frombuffer(own.as_buffer(), np.uint32) for own in table.column("hashes")]), return_counts=True)
        classes, frequent = np.zeros(size, np.uint8), counts > SMALL_REGION
        np.maximum.at(classes, hashes[frequent].astype(np.int64) * size >> 32, np.log2(counts[frequent]).astype(np.uint8))
        return pa.table({"range": table.column("range")[:1], "classes": pa.array([classes.tobytes()], pa.binary())})

    counted = docs.select("text").mapInArrow(deal, "range long, hashes binary").groupBy("range").applyInArrow(classify, "range long, classes binary")
    found = {row["range"]: row["classes"] for row in counted.collect()}  # COUNTERS bytes in all
    return np.frombuffer(b"".join(found.get(k, bytes(size)) for k in range(HASH_RANGES)), np.uint8)


def rare_shingles(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """shingle and set_a: of each text as many of its rarest shingles as a linked text cannot lack altogether."""
    sent = docs.sparkSession.sparkContext.broadcast(frequencies)

    def rarest(part: TextSlice) -> dict:
        kept, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for own in shingle_sets(part.data, part.offsets):
            if len(own):
                rank = (sent.value[own >> np.uint64(65 - COUNTERS.bit_length())].astype(np.uint64) << np.uint64(58)) | (own >> np.uint64(6))
                kept.append(own[np.argsort(rank, kind="stable")[: len(own) - -(-SIMILAR_PERCENT * len(own) // 100) + 1]])
                owners.append(np.full(len(kept[-1]), own.sum(dtype=np.uint64)))
        return {"shingle": np.concatenate(kept).view(np.int64), "set_a": np.concatenate(owners).view(np.int64)}

    return map_texts(docs.select("text"), rarest, "shingle long, set_a long")


def shared_regions(shingles: DataFrame) -> DataFrame:
    """region, set_a, the region's number of different sets (n) and the least of them (first), for regions of at least two."""
    region = Window.partitionBy("shingle")
    ranked = shingles.withColumn("rank", F.dense_rank().over(region.orderBy("set_a")))
    sized = ranked.select(F.col("shingle").alias("region"), "set_a", F.max("rank").over(region).alias("n"), F.min("set_a").over(region).alias("first"))
    return stored(sized.where("n > 1").distinct())


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts whose doc_id is in the column needed_id, which has no repeats."""
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    return docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("needed_id"), "left_semi")


def _sets_of(docs: DataFrame, ids: DataFrame, encode: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> DataFrame:
    """text_id and shingles, the encoded set."""

    def shingle(part: TextSlice) -> dict:
        return {"text_id": part.rows.column("doc_id"), "shingles": pa.array([encode(own) for own in shingle_sets(part.data, part.offsets)], pa.binary())}

    return map_texts(_texts_of(docs, ids), shingle, "text_id long, shingles binary")


def occupancy(own: np.ndarray) -> bytes:
    """How many of a set's hashes fall in each of BUCKETS ranges; 255 stands for more."""
    return np.minimum(np.bincount((own >> np.uint64(40)).astype(np.int64) % BUCKETS, minlength=BUCKETS), 255).astype(np.uint8).tobytes()


def may_be_similar(one: memoryview, other: memoryview) -> bool:
    """Whether two sets with these occupancies can be similar: they share no more than the lesser count of each range."""
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    return max(a.max(), b.max()) == 255 or bool(is_similar(np.minimum(a, b).sum(dtype=np.int64), a.sum(dtype=np.int64), b.sum(dtype=np.int64)))


def are_similar(one: memoryview, other: memoryview) -> bool:
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    merged = np.sort(np.concatenate([a, b]), kind="stable")  # merges the two sorted runs
    return bool(is_similar(np.count_nonzero(merged[1:] == merged[:-1]), len(a), len(b)))


def filter_pairs(pairs: DataFrame, docs: DataFrame, encode: Callable[[np.ndarray], bytes], decide: Callable[[memoryview, memoryview], bool]) -> DataFrame:
    """The pairs (a, b) of texts whose encoded shingle sets pass the test."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("needed_id")).distinct())
    sets = stored(_sets_of(docs, needed, encode))
    own = pairs.join(sets, F.col("a") == F.col("text_id")).select("a", "b", "shingles")
    both = own.join(sets.withColumnRenamed("shingles", "others"), F.col("b") == F.col("text_id")).select("a", "b", "shingles", "others")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [decide(one.as_buffer(), other.as_buffer()) for one, other in zip(batch.column("shingles"), batch.column("others"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest position that links reach, from exact comparisons.

    One set after another is compared with all that were not yet; once those left are
    connected, nothing more can change.
    """
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(own) for own in sets])
    starts = np.cumsum(sizes) - sizes
    component, left, marked = np.arange(len(sets)), np.ones(len(sets), bool), np.zeros(len(tokens) + 1, np.int64)
    while True:
        members = np.bincount(component[left], minlength=len(sets))
        strays = np.flatnonzero(left & (component != members.argmax()))
        if not len(strays):
            return component
        own = strays[0]
        marked[tokens[starts[own] : starts[own] + sizes[own]]] = 1
        near = left & is_similar(np.add.reduceat(marked[tokens], starts), sizes, sizes[own])
        marked[:] = 0
        joined = np.unique(component[near])
        component[np.isin(component, joined)] = joined[0]
        left[own] = False


def _divide(cells: DataFrame, large: DataFrame, step: int) -> DataFrame:
    """Divide large cells into Voronoi cells around pivots, with the texts near a boundary in each cell that may hold a partner.

    If x lies in the cell of its nearest pivot p and y is within the radius of x, then
    y is no more than two radii farther from p than from its own nearest pivot.
    """
    chosen = Window.partitionBy("cell").orderBy(F.xxhash64("text_id", F.lit(step)))
    pivots = cells.join(large, "cell", "left_semi").withColumn("rank", F.row_number().over(chosen)).where(F.col("rank") <= PIVOTS)
    pivots = pivots.groupBy(F.col("cell").alias("of_cell")).agg(F.collect_list("shingles").alias("pivots"))  # PIVOTS for each cell

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = [], []
            for k, (own_set, pivot_sets) in enumerate(zip(batch.column("shingles"), batch.column("pivots"), strict=True)):
                own, distances = np.frombuffer(own_set.as_buffer(), np.uint64), []
                for pivot in pivot_sets.values:
                    other = np.frombuffer(pivot.as_buffer(), np.uint64)
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    distances.append(1 - shared / (len(own) + len(other) - shared))
                near = np.flatnonzero(np.array(distances) <= min(distances) + 2 * RADIUS + 1e-9)
                rows += [k] * len(near)
                places += near.tolist()
            yield pa.RecordBatch.from_arrays([*(batch.column(name).take(pa.array(rows, pa.int64())) for name in ("cell", "text_id", "shingles")), pa.array(places, pa.int64())], ["cell", "text_id", "shingles", "place"])

    placed = cells.join(pivots, F.col("cell") == F.col("of_cell")).select("cell", "text_id", "shingles", "pivots").mapInArrow(place, "cell long, text_id long, shingles binary, place long")
    return placed.select(F.xxhash64("cell", "place").alias("cell"), "text_id", "shingles", F.col("cell").alias("parent"))


def _in_blocks(cells: DataFrame, parts: Column) -> DataFrame:
    """Divide cells that pivots cannot: every two of a cell's blocks meet in a cell of their own."""
    block = F.pmod(F.xxhash64("text_id"), parts)
    return cells.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))).select(
        F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "text_id", "shingles")


def crowd_links(crowds: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that connect similar texts of each crowd; `crowds` has text_id and cell, the crowd's number."""
    sets = _sets_of(docs, crowds.select(F.col("text_id").alias("needed_id")).distinct())
    cells = stored(crowds.withColumnRenamed("text_id", "crowd_text").join(sets, F.col("crowd_text") == F.col("text_id")).select("cell", "text_id", "shingles"))
    size, step, ready = F.sum(F.octet_length("shingles") / 8), 0, []
    while True:
        sizes = stored(cells.groupBy("cell").agg(size.alias("size")))
        ready.append(cells.join(sizes.where(F.col("size") <= CELL_SHINGLES), "cell", "left_semi"))
        large = sizes.where(F.col("size") > CELL_SHINGLES)
        if large.isEmpty():
            break
        step += 1
        divided = stored(_divide(cells, large, step))
        # Where a part is nearly as large as the whole, pivots do not help: those cells are dealt out in blocks.
        largest = divided.groupBy("cell", "parent").agg(size.alias("part")).groupBy("parent").agg(F.max("part").alias("part"))
        stuck = large.join(largest, F.col("cell") == F.col("parent")).where("part > 0.7 * size").select(F.col("cell").alias("stuck_cell"), F.ceil(F.col("size") * 2 / CELL_SHINGLES).alias("parts"))
        ready.append(_in_blocks(cells.join(stuck, F.col("cell") == F.col("stuck_cell")), F.col("parts")).select("cell", "text_id", "shingles"))
        cells = divided.join(stuck, F.col("parent") == F.col("stuck_cell"), "left_anti").select("cell", "text_id", "shingles")

    def join(table: pa.Table) -> pa.Table:
        ids = table.column("text_id").to_numpy()
        first = linked_sets([np.frombuffer(own.as_buffer(), np.uint64) for own in table.column("shingles")])
        return pa.table({"a": ids, "b": ids[first]}).filter(pa.array(first != np.arange(len(ids))))

    links = None
    for part in ready:
        found = part.groupBy("cell").applyInArrow(join, "a long, b long")
        links = found if links is None else links.union(found)
    return links


def similar_components(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """node and component of every text that is linked with a text of another shingle set.

    `classes` has the text that stands for each set: first_id, set_a and n_shingles.
    """
    regions = shared_regions(rare_shingles(docs, shingle_frequencies(docs)))
    small = regions.where(F.col("n") <= SMALL_REGION).select("region", "set_a")
    other = small.select(F.col("region").alias("of_region"), F.col("set_a").alias("other_a"))
    met = small.join(other, (F.col("region") == F.col("of_region")) & (F.col("set_a") < F.col("other_a"))).select("set_a", "other_a").distinct()
    one = classes.select(F.col("set_a").alias("a_set"), F.col("first_id").alias("a"), F.col("n_shingles").alias("a_size"))
    two = classes.select(F.col("set_a").alias("b_set"), F.col("first_id").alias("b"), F.col("n_shingles").alias("b_size"))
    like_sizes = 100 * F.least("a_size", "b_size") >= SIMILAR_PERCENT * F.greatest("a_size", "b_size")
    pairs = stored(met.join(one, F.col("set_a") == F.col("a_set")).join(two, F.col("other_a") == F.col("b_set")).where(like_sizes).select("a", "b"))
    # Most pairs share little more than the rare shingle; their occupancies, a fraction of the sets, tell.
    links = filter_pairs(stored(filter_pairs(pairs, docs, occupancy, may_be_similar)), docs, np.ndarray.tobytes, are_similar)

    # Near copies share many regions, and most of these begin with the same set: together they are one crowd.
    crowded = regions.where(F.col("n") > SMALL_REGION).select("first", "set_a").distinct()
    crowds = stored(crowded.join(one, F.col("set_a") == F.col("a_set")).select(F.col("first").alias("cell"), F.col("a").alias("text_id")))
    return connected_components(links.union(crowd_links(crowds, docs)))


def jaccard_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    component_id is the smallest doc_id that links reach; two documents are linked
    when 75 % of the shingles in either are in both. A null or blank text has no
    shingles and no links. `docs` has a whole-number doc_id and text; a repeated
    row is returned as often as it occurs, and one without doc_id links to nothing
    but equal texts. An empty table gives an empty result.
    """
    signatures = stored(set_fingerprints(docs))
    filled = signatures.where("n_shingles > 0")
    classes = stored(filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id")))
    components = similar_components(docs, classes.where("first_id is not null"))
    # Of equal sets only the first text took part; the others share its component.
    of_set = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"), F.col("n_shingles").alias("size"), F.coalesce("component", "first_id").alias("component")
    )
    same = (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("n_shingles") == F.col("size"))
    return signatures.join(of_set, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
