"""Balanced shards on small made-up graphs."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from shoplake.llm.sharding import admitted_shares, balanced_shards


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def shard(spark, docs, links, shards):
    """The shards of each link's documents, after a check that counts and slots are even."""
    table = spark.createDataFrame([(doc, "old") for doc in docs], "doc_id long, shard string")
    rows = balanced_shards(table, spark.createDataFrame(links, "doc_id long, link string"), shards).collect()
    assert Counter(row.doc_id for row in rows) == Counter(docs)
    slots, of_doc, of_link = defaultdict(list), {}, defaultdict(Counter)
    for row in rows:
        slots[row.shard].append(row.slot)
        of_doc[row.doc_id] = row.shard
    sizes = [len(slots[k]) for k in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(own) == list(range(len(own))) for own in slots.values())
    for doc, link in links:
        if doc is not None and link is not None:
            of_link[link][of_doc[doc]] += 1
    return of_link


def test_linked_documents_share_a_shard(spark):
    groups = shard(spark, list(range(1001)), [(k, f"g{k // 3}") for k in range(600)] + [(None, "g1"), (700, None)], 8)
    assert sum(len(held) > 1 for held in groups.values()) <= 7


def test_documents_with_several_links_follow_their_neighbours(spark):
    # Chains: each document is linked with the next one of its twenty.
    links = [(k + step, f"e{k}") for k in range(800) if k % 20 < 19 for step in (0, 1)]
    groups = shard(spark, list(range(800)), links, 4)
    assert sum(len(held) > 1 for held in groups.values()) < 0.55 * len(groups)  # three quarters if documents are dealt out blindly


def test_a_group_larger_than_a_shard_is_spread_over_few(spark):
    groups = shard(spark, list(range(1200)), [(k, "hot") for k in range(400)] + [(k, f"g{k // 2}") for k in range(400, 600)], 8)
    assert sum(count for _, count in groups["hot"].most_common(3)) > 350


def test_small_empty_and_repeated_input(spark):
    shard(spark, [5, 5, None, 6], [(5, "a"), (6, "a")], 8)
    shard(spark, [], [], 3)


def test_shards_admit_no_more_than_fits():
    assert admitted_shares([10, 10], [[0, 5], [5, 0]], 10) == [1.0, 1.0]
    assert admitted_shares([10, 4], [[0, 8], [0, 0]], 8) == [1.0, 0.5]
