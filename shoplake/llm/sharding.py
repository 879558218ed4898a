"""Sharding by balanced label propagation: linked documents share a shard, and shards have equal sizes.

Every document starts in some shard. In each round it wants to move to the shard
that holds most documents linked with it; quotas let in only as many as the
shard has room for, counting those that leave. Links are given as groups (all
documents with one link value are linked), so no pairs are listed. Finally the
documents, ordered by shard, are cut into equal stretches; documents without links
lie at both ends of a shard, so a cut seldom divides linked ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.operators.ranking import global_row_number

#: A link with more documents than this, or than a part of a shard, is joined in SALTS parts and moves document by document.
HOT_LINK = 10_000
HOT_PART = 1 / 16
SALTS = 32
ROUNDS = 12
#: A shard that lets in a smaller share of those who want to move there is full; the others look elsewhere.
FULL = 0.05


def _chance(*parts: Column | str | int) -> Column:
    """A number from 0 to 1 that follows from the parts alone."""
    hashed = F.xxhash64(*(F.lit(part) if isinstance(part, int) else part for part in parts))
    return F.pmod(hashed, F.lit(1 << 20)) / float(1 << 20)


def admitted_shares(loads: list[int], wishes: list[list[int]], capacity: float) -> list[float]:
    """Share of the documents wishing to enter each shard that fit in, given that others leave it.

    `wishes[s][t]` counts the documents of shard s that wish to move to shard t.
    """
    every, shares = range(len(loads)), [1.0] * len(loads)
    for _ in range(50):
        leaving = [sum(wishes[s][t] * shares[t] for t in every) for s in every]
        entering = [sum(wishes[s][t] for s in every) for t in every]
        shares = [min(1.0, max(0.0, capacity - loads[t] + leaving[t]) / entering[t]) if entering[t] else 1.0 for t in every]
    return shares


def propagate_labels(links: DataFrame, shards: int, capacity: float, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, link (its least) and shard of every document that shares a link; `links` has doc_id and link."""
    sizes = links.groupBy("link").agg(F.count("*").alias("size")).where("size > 1")
    hot = F.col("size") > min(HOT_LINK, capacity * HOT_PART)
    salt = F.when(hot, F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).otherwise(0)
    members = stored(links.join(sizes, "link").select("doc_id", "link", salt.alias("salt"), hot.alias("hot")))
    first = members.groupBy("doc_id").agg(F.min("link").alias("link"), F.count("*").alias("n_links"), F.max("hot").alias("hot"))
    labels = stored(first.withColumn("shard", F.floor(_chance("doc_id", 0) * shards).cast("int")))
    held = [f"held_{k}" for k in range(shards)]
    full: set[int] = set()
    for step in range(1, rounds + 1):
        placed = members.join(labels.select("doc_id", "shard"), "doc_id")
        counts = placed.groupBy("link").agg(*(F.count_if(F.col("shard") == k).alias(name) for k, name in enumerate(held)), F.max("hot").alias("hot"))
        salted = counts.withColumn("salt", F.explode(F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))))).drop("hot")
        near = members.drop("hot").join(salted, ["link", "salt"]).groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in held))
        # A document counts itself once, not for each link. All members of a link so count the same documents, and as
        # they break ties alike, they choose the same shard.
        choices = [
            F.struct(F.when(F.col("shard") == k, F.col(name) - F.col("n_links") + 1).otherwise(-1 if k in full else F.col(name)).alias("n"), F.xxhash64("link", F.lit(k)).alias("tie"), F.lit(k).alias("shard"))
            for k, name in enumerate(held)
        ]
        wishes = stored(labels.join(near, "doc_id").select("doc_id", "link", "n_links", "hot", "shard", F.greatest(*choices)["shard"].alias("wish")))
        flows = [[0] * shards for _ in range(shards)]
        for row in wishes.groupBy("shard", "wish").count().collect():  # at most shards * shards rows
            flows[row["shard"]][row["wish"]] = row["count"]
        loads = [sum(flow) for flow in flows]
        for k in range(shards):
            flows[k][k] = 0
        if sum(map(sum, flows)) <= sum(loads) // 1000:
            break
        shares = admitted_shares(loads, flows, capacity)
        full = {k for k in full if loads[k] > 0.9 * capacity} | {k for k, share in enumerate(shares) if share < FULL}
        share = F.element_at(F.array(*map(F.lit, shares)), F.col("wish") + 1)
        # Small groups move as a whole; one that is too large for a shard is divided.
        moves = F.when(F.col("hot"), _chance("doc_id", step)).otherwise(_chance("link", step)) < share
        # Of documents with several links only half move at a time, or neighbours would change places for ever.
        moves = moves & ((F.col("n_links") == 1) | (_chance("doc_id", -step) < 0.5))
        labels = stored(wishes.select("doc_id", "link", "n_links", "hot", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard")))
    return labels.drop("hot", "n_links")


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int = 8, rounds: int = ROUNDS) -> DataFrame:
    """All rows of `docs` with shard (from 0) and slot, the place in the shard (from 0, without gaps).

    `docs` has doc_id, and `links` doc_id and link: documents with an equal link
    belong together. Shards differ by one row at most. Groups larger than a shard are
    spread over as few as possible. Null doc_ids and links link to nothing. Each of
    several rows with one doc_id has a slot of its own. Existing columns shard and
    slot are replaced. With fewer rows than shards some shards stay empty.
    """
    total = docs.count()
    least, larger = divmod(total, shards)
    labels = propagate_labels(links.where("doc_id is not null and link is not null").select("doc_id", "link").distinct(), shards, total / shards, rounds)
    loads = {row["shard"]: row["count"] for row in labels.groupBy("shard").count().collect()}  # one row for each shard
    # Documents without links fill what is left of each shard.
    room = [max(0, total / shards - loads.get(k, 0)) for k in range(shards)]
    free, filled = sum(room) or 1.0, F.lit(shards - 1)
    for k in reversed(range(shards - 1)):
        filled = F.when(_chance("doc_id", -101) < sum(room[: k + 1]) / free, k).otherwise(filled)
    kept = [F.col(f"d.`{name}`") for name in docs.columns if name not in ("shard", "slot")]
    named = labels.select(F.col("doc_id").alias("labelled_id"), F.col("link").alias("group"), F.col("shard").alias("label"))
    side = F.when(F.col("group").isNotNull(), 1).when(_chance("doc_id", -102) < 0.5, 0).otherwise(2)
    placed = docs.alias("d").join(named, F.col("d.doc_id") == F.col("labelled_id"), "left").select(
        F.struct(*kept).alias("row"), F.col("d.doc_id").alias("doc_id"), "group", F.coalesce("label", filled).alias("label")
    ).withColumn("side", side)
    ranked = global_row_number(placed, [F.col(name) for name in ("label", "side", "group", "doc_id")], "place", "long")
    place, long_part = F.col("place") - 1, larger * (least + 1)
    shard = F.when(place < long_part, F.floor(place / (least + 1))).otherwise(larger + F.floor((place - long_part) / max(least, 1)))
    slot = F.when(place < long_part, place % (least + 1)).otherwise((place - long_part) % max(least, 1))
    return ranked.select("row.*", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
