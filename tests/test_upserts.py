"""Upserts that cost what the batch costs, repairs, and histories with untouched closed versions (made-up rows)."""

from __future__ import annotations

import pytest

from shoplake.operators.history import scd2_timestamp
from shoplake.sources import storage
from shoplake.sources.storage import TableStore
from tests.rows import ts


def rows(spark, values):
    return spark.createDataFrame([(k, n, ts(at)) for k, n, at in values], "k string, n int, date_load timestamp").coalesce(1)


def content(store):
    return sorted((r.k, r.n) for r in store.read("gold", "t").collect())


@pytest.fixture()
def store(spark, scratch):
    table = TableStore(spark, scratch)
    table.upsert("gold", "t", rows(spark, [(f"k{i:02d}", i, "2024-01-01 00:00") for i in range(40)]), ["k"])
    return table


def test_a_small_batch_opens_no_stored_file(spark, store, monkeypatch):
    first = store.version("gold", "t")["parts"]
    with monkeypatch.context() as closed:
        closed.setattr(store, "_read_paths", lambda *_: pytest.fail("a stored file was opened"))
        store.upsert("gold", "t", rows(spark, [("k01", 100, "2024-02-01 00:00"), ("new", 5, "2024-02-01 00:00")]), ["k"])
        store.upsert("gold", "t", rows(spark, [("k01", 200, "2024-03-01 00:00")]), ["k"])
    assert store.version("gold", "t")["parts"][:1] == first and len(store.version("gold", "t")["parts"]) == 3
    assert content(store) == sorted([(f"k{i:02d}", 200 if i == 1 else i) for i in range(40)] + [("new", 5)])
    assert store.rows("gold", "t") == 41 and store.high_water_mark("gold", "t") == ts("2024-03-01 00:00").timestamp() * 1e6
    mark = int(ts("2024-01-15 00:00").timestamp() * 1e6)
    assert sorted((r.k, r.n) for r in store.read_since("gold", "t", mark).collect()) == [("k01", 200), ("new", 5)]


def test_added_parts_are_folded_in(spark, store, monkeypatch):
    monkeypatch.setattr(storage, "FOLD_PARTS", 3)
    for n in range(100, 103):
        store.upsert("gold", "t", rows(spark, [("k01", n, "2024-02-01 00:00")]), ["k"])
    assert len(store.version("gold", "t")["parts"]) == 1 and store.rows("gold", "t") == 40 and ("k01", 102) in content(store)
    store.upsert("gold", "t", rows(spark, [(f"k{i:02d}", -i, "2024-03-01 00:00") for i in range(20)]), ["k"])
    assert len(store.version("gold", "t")["parts"]) == 1 and ("k19", -19) in content(store)


def test_columns_follow_the_batch_or_the_table(spark, store):
    wider = rows(spark, [("k01", 1, "2024-02-01 00:00")]).selectExpr("k", "n", "'x' AS extra", "date_load")
    store.upsert("gold", "t", wider, ["k"], sync_schema=False)
    assert store.read("gold", "t").columns == ["k", "n", "date_load"]
    store.upsert("gold", "t", wider, ["k"])
    assert store.read("gold", "t").columns == ["k", "n", "extra", "date_load"] and len(content(store)) == 40


def test_closed_versions_are_never_rewritten(spark, scratch):
    store, states = TableStore(spark, scratch), [rows(spark, [("a", n, f"2024-0{n}-01 00:00"), *([("b", 7, "2024-01-01 00:00")] if n == 1 else [])]) for n in (1, 2, 3)]
    closed = []
    for state in states:
        store.extend_history("silver", "h", lambda opened: scd2_timestamp(opened, state, "k", "date_load"), "date_load")
        files = {f for f in store.read("silver", "h").inputFiles() if "=closed" in f}
        assert set(closed) <= files
        closed = files
    whole = scd2_timestamp(None, states[0].union(states[1]).union(states[2]), "k", "date_load")
    assert sorted(map(repr, store.read("silver", "h").collect())) == sorted(map(repr, whole.collect()))
