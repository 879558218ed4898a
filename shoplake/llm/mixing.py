"""Mixing sources to target weights with a proportionate-fair schedule.

Each source's documents form blocks. Of two streams with weights w and 1 - w, block
number i of the first is released at time i / w and due at (i + 1) / w, and the
released block that is due first goes next. For two streams this order has a closed
form: the block's place follows from its number alone. More sources are mixed two at
a time, in a binary tree that halves their weights, so every document finds its place
by itself, however long the schedule is.

A source strays from its target by at most half a block at each node of the tree,
less what the nodes above dilute. That bound is known for each set of weights, and
blocks are scheduled in parts small enough to keep it below one block.
"""

from __future__ import annotations

from collections.abc import Mapping
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights are whole numbers that add up to about 2^WEIGHT_BITS; none is zero.
WEIGHT_BITS = 40
LEVELS = WEIGHT_BITS + 3
BUCKET_ROWS = 20_000
BROADCAST_SOURCES = 50_000

#: A block's place among its own stream and the sibling's, for each node from the source up. Exact in whole numbers.
PLACE = """aggregate(path, block, (place, node) -> place + least(node.sibling_blocks,
    (cast(2 * place + 1 as decimal(20, 0)) * cast(node.own + node.sibling as decimal(15, 0)) - node.is_left) div cast(2 * node.own as decimal(15, 0)) - place))"""


def _met_nodes(levels: DataFrame, unit_rows: int) -> DataFrame:
    """For each stream the nodes on its way to the root at which it meets a sibling: both weights, and the sibling's blocks of unit_rows."""
    nodes = levels.groupBy("level", "node").agg(F.sum("share").alias("own"), F.sum(F.ceil(F.col("n") / unit_rows)).alias("blocks"))
    sibling = nodes.select(F.col("level").alias("of_level"), F.col("node").bitwiseXOR(F.lit(1)).alias("of_node"), F.col("own").alias("sibling"), F.col("blocks").alias("sibling_blocks"))
    own = nodes.select(F.col("level").alias("own_level"), F.col("node").alias("own_node"), "own")
    met = levels.join(sibling, (F.col("level") == F.col("of_level")) & (F.col("node") == F.col("of_node")))
    return met.join(own, (F.col("level") == F.col("own_level")) & (F.col("node") == F.col("own_node")))


def source_paths(sources: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """source, stream (its number) and path (the nodes to the root), and the rows of a scheduled part of a block.

    `sources` has source, n and weight. Similar weights are neighbours in the tree.
    """
    in_order = Window.orderBy(F.desc("weight"), "source")  # one row for each source
    share = F.greatest(F.lit(1), F.round(F.col("weight") / F.sum("weight").over(Window.partitionBy()) * 2**WEIGHT_BITS).cast("long"))
    # A source's number is the middle of its stretch when all weights are laid end to end; its leading bits are its nodes.
    numbered = sources.withColumn("share", share).withColumn("stream", 2 * F.sum("share").over(in_order) - F.col("share")).checkpoint()
    levels = numbered.select("stream", "share", "n", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))).alias("level")).withColumn("node", F.expr(f"shiftright(stream, {LEVELS} - level)"))
    strays = _met_nodes(levels, block_rows).groupBy("stream").agg((F.sum(F.col("share") / F.col("own")) / 2).alias("blocks"))
    unit_rows = max(1, block_rows // max(1, math.ceil(strays.agg(F.max("blocks")).first()[0] or 0)))
    node = F.struct((-F.col("level")).alias("order"), "own", "sibling", "sibling_blocks", (1 - F.col("node") % 2).alias("is_left"))
    paths = _met_nodes(levels, unit_rows).groupBy(F.col("stream").alias("of_stream")).agg(F.array_sort(F.collect_list(node)).alias("path"))  # at most LEVELS nodes
    return numbered.join(paths, F.col("stream") == F.col("of_stream"), "left").select("source", "stream", "path").checkpoint(), unit_rows


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_rows: int = 16, seed: int = 0) -> DataFrame:
    """All rows of `docs` with mix_position, the place of each in the mixed order.

    `docs` has doc_id and source. `weights` gives the target weight of each source;
    one without a weight gets the smallest weight given. By default a source weighs
    the square root of its size, which lifts small sources. Until a source runs out, no
    source is ever `block_rows` rows ahead of or behind its target (with blocks of a few
    rows, which cannot be divided, up to twice that). The places of a source that has run
    out go to those of similar weight. Every row appears once, repeated ones too. Null is
    a source of its own. A source's rows are shuffled by a hash of doc_id. Positions are
    unique and ascending but leave gaps after a source's last, partly filled block. An
    existing column mix_position is replaced. An empty table gives an empty result.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n")).checkpoint()
    weight: Column = F.sqrt("n")
    if weights:
        table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        weight = F.coalesce(F.try_element_at(table, F.col("source").cast("string")), F.lit(min(weights.values()))).cast("double")
    paths, unit_rows = source_paths(counts.withColumn("weight", weight), block_rows)
    total, sources = counts.agg(F.sum("n"), F.count("*")).first()
    small = F.broadcast if sources <= BROADCAST_SOURCES else lambda table: table
    streams = small(paths.select(F.col("source").alias("own_source"), "stream"))

    # Number the rows of each source: by hash bucket, so that no task holds a whole source.
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(math.ceil((total or 0) / BUCKET_ROWS) or 1))
    named = lambda table: table.join(streams, F.col("source").eqNullSafe(F.col("own_source"))).drop("own_source")
    sizes = named(docs.select("source", bucket.alias("bucket")).groupBy("source", "bucket").agg(F.count("*").alias("n")))
    before = sizes.select(F.col("stream").alias("of_stream"), F.col("bucket").alias("of_bucket"), (F.sum("n").over(Window.partitionBy("stream").orderBy("bucket")) - F.col("n")).alias("before"))
    rows = named(docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "mix_position")).alias("row"), "source", bucket.alias("bucket"), F.xxhash64("doc_id", F.lit(seed + 1)).alias("order"), "doc_id"))
    numbered = (
        rows.withColumn("nth_row", F.row_number().over(Window.partitionBy("stream", "bucket").orderBy("order", "doc_id")) - 1)
        .join(before, (F.col("stream") == F.col("of_stream")) & (F.col("bucket") == F.col("of_bucket")))
        .withColumn("nth_row", F.col("nth_row") + F.col("before"))
        .withColumn("block", F.floor(F.col("nth_row") / unit_rows))
    )
    placed = numbered.join(small(paths.select(F.col("stream").alias("path_stream"), "path")), F.col("stream") == F.col("path_stream"))
    place = F.when(F.col("path").isNull(), F.col("block")).otherwise(F.expr(PLACE))
    return placed.select("row.*", (place * unit_rows + F.col("nth_row") % unit_rows).cast("long").alias("mix_position"))
