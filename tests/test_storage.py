"""The versioned table store and the incremental operators: append, upsert, schema sync, atomic publish."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.operators.incremental import incremental_filter, schema_sync, upsert
from shoplake.sources.storage import TableStore
from tests.rows import ts


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_append_keeps_stored_rows_and_marks(spark, scratch):
    store = TableStore(spark, scratch)
    t1, t2 = ts("2024-01-01 00:00"), ts("2024-01-02 00:00")
    store.append("silver", "t", spark.createDataFrame([("o1", t1)], "id string, date_load timestamp"))
    store.append("silver", "t", spark.createDataFrame([("o1", t2)], "id string, date_load timestamp"))
    assert store.rows("silver", "t") == 2
    assert store.high_water_mark("silver", "t") == int(t2.timestamp()) * 1_000_000
    assert _rows(store.read("silver", "t"), "id") == [("o1",), ("o1",)]


def test_empty_batch_publishes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([("a", ts("2024-01-01 00:00"))], "id string, date_load timestamp")
    first = store.append("silver", "t", df)
    again = store.append("silver", "t", df.where(F.lit(False)), skip_empty=True)
    assert again["version"] == first["version"]


def test_incremental_filter_is_strict_and_first_run_takes_all(spark):
    t1, t2, t3 = ts("2024-01-01 00:00"), ts("2024-01-02 00:00"), ts("2024-01-03 00:00")
    src = spark.createDataFrame([(1, t1), (2, t2), (3, t3)], "k int, synced timestamp")
    mark = int(t2.timestamp()) * 1_000_000
    assert _rows(incremental_filter(src, mark, "synced"), "k") == [(3,)]
    assert _rows(incremental_filter(src, None, "synced"), "k") == [(1,), (2,), (3,)]


def test_upsert_replaces_inserts_and_never_deletes(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    assert _rows(upsert(target, batch, ["k"]), "k", "v") == [("a", 1), ("b", 3), ("c", 4)]


def test_upsert_adopts_batch_columns(spark):
    target = spark.createDataFrame([("a", "x1"), ("b", "x2")], "k string, x string")
    batch = spark.createDataFrame([("b", 7)], "k string, y int")
    merged = upsert(target, batch, ["k"], sync_schema=True)
    assert merged.columns == ["k", "y"]
    assert _rows(merged, "k", "y") == [("a", None), ("b", 7)]


def test_schema_sync_casts_changed_types(spark):
    df = spark.createDataFrame([("1",)], "v string")
    synced = schema_sync(df, spark.createDataFrame([], "v int, w string").schema)
    assert synced.dtypes == [("v", "int"), ("w", "string")]


class Stop(RuntimeError):
    pass


def test_interrupted_write_leaves_previous_version_readable(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite("gold", "t", spark.createDataFrame([(1,)], "v int"), load_col=None)

    def stop(_table):
        raise Stop()

    with pytest.raises(Stop):
        store.overwrite("gold", "t", spark.createDataFrame([(2,), (3,)], "v int"), load_col=None, before_publish=stop)
    assert _rows(store.read("gold", "t"), "v") == [(1,)]
    assert store.read("gold", "missing") is None


def test_counts_add_up_in_few_parts(spark, scratch):
    store = TableStore(spark, scratch)
    changes = lambda rows: spark.createDataFrame(rows, "k string, n bigint")
    store.add_counts("gold", "c", changes([(f"k{i}", 1) for i in range(100)] + [(None, 2)]), "n")
    first = store.version("gold", "c")["parts"][0]
    for i in range(9):
        entry = store.add_counts("gold", "c", changes([(f"k{i}", -1), ("new", 1), (None, 1), (None, -1)]), "n", {"batch_id": i})
    assert entry["parts"][0] == first and len(entry["parts"]) <= 4 and entry["meta"] == {"batch_id": 8}
    got = {r.k: r.n for r in store.read("gold", "c").groupBy("k").agg(F.sum("n").alias("n")).where("n <> 0").collect()}
    assert got == {**{f"k{i}": 1 for i in range(9, 100)}, "new": 9, None: 2}


def test_read_since_skips_older_parts(spark, scratch):
    store = TableStore(spark, scratch)
    t1, t2 = ts("2024-01-01 00:00"), ts("2024-01-02 00:00")
    store.append("silver", "t", spark.createDataFrame([("a", t1)], "id string, date_load timestamp"))
    store.append("silver", "t", spark.createDataFrame([("b", t2)], "id string, date_load timestamp"))
    mark = int(t1.timestamp()) * 1_000_000
    newer = store.read_since("silver", "t", mark)
    assert _rows(newer, "id") == [("b",)]
    second = store.version("silver", "t")["parts"][1]["path"]
    assert newer.inputFiles() and all(f"/{second}/" in f for f in newer.inputFiles())
    assert _rows(store.read_since("silver", "t", None), "id") == [("a",), ("b",)]


def test_keys_take_little_more_than_their_entropy(spark, scratch):
    """A hexadecimal digit holds half a byte; stored keys come near that."""
    store = TableStore(spark, scratch)
    store.overwrite("gold", "keys", spark.range(20_000).coalesce(1).select(F.md5(F.col("id").cast("string")).alias("key")), load_col=None)
    folder = Path(store.location("gold", "keys"))
    assert sum(file.stat().st_size for file in folder.rglob("*.parquet")) < 0.65 * 32 * 20_000
