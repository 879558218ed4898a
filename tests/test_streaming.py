"""Streaming jobs over made-up rows landed as files in several arrivals, with restarts between them."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.plans.staging import stg_events
from shoplake.sources.storage import TableStore
from shoplake.streaming.events import event_type_hourly, ingest_events, order_shipment, product_funnel, read_staged_events
from shoplake.streaming.orders import merge_order_stream
from shoplake.streaming.state import changes_of_latest
from tests.compare import canonical_rows
from tests.rows import table, ts


def _land(df, scratch, n):
    df.coalesce(1).write.parquet(f"{scratch}/landing/arrival-{n:04d}")
    return f"{scratch}/landing/*/*.parquet"


def _event(eid, etype, user, product, created, synced, deleted=None):
    return {"event_id": eid, "event_type": etype, "user_id": user, "product_id": product, "page_url": " x ",
            "session_id": "s", "created_at": created and ts(created), "_fivetran_synced": ts(synced),
            "_fivetran_deleted": deleted}


FIRST = [
    _event("e1", "page_view", "u1", "p1", "2024-01-01 10:05", "2024-01-01 11:00"),
    _event("e2", "add_to_cart", "u1", "p1", "2024-01-01 10:10", "2024-01-01 11:00"),
    _event("e3", " Page_View ", "u2", "p2", "2024-01-01 11:30", "2024-01-01 12:00"),
    _event("e4", "add_to_cart", "", "p1", "2024-01-01 10:20", "2024-01-01 12:00"),
]
# A re-sync that moves e1 to another hour and type, a late row, an exact copy and a row without a time.
SECOND = [
    _event("e1", "add_to_cart", "u3", "p1", "2024-01-01 12:05", "2024-01-02 09:00"),
    _event("e5", "page_view", "u2", "p2", "2023-12-01 08:00", "2024-01-03 00:00"),
    _event("e2", "add_to_cart", "u1", "p1", "2024-01-01 10:10", "2024-01-01 11:00"),
    _event("e6", "page_view", None, "p2", None, "2024-01-03 00:00", True),
]


def test_ingest_keeps_every_row_once_across_restarts(spark, scratch):
    first, second = table(spark, "raw_events", FIRST), table(spark, "raw_events", SECOND)
    source = _land(first, scratch, 0)
    ingest_events(spark, source, f"{scratch}/stg", f"{scratch}/ckpt", max_files_per_trigger=1)
    _land(second, scratch, 1)
    ingest_events(spark, source, f"{scratch}/stg", f"{scratch}/ckpt", max_files_per_trigger=1)
    ingest_events(spark, source, f"{scratch}/stg", f"{scratch}/ckpt", max_files_per_trigger=1)
    got = canonical_rows(read_staged_events(spark, f"{scratch}/stg").collect())
    assert got == canonical_rows(stg_events(first.unionByName(second)).collect())


def _brute_hourly(rows):
    latest = {}
    for r in rows:
        if r["event_id"] not in latest or r["_fivetran_synced"] > latest[r["event_id"]]["_fivetran_synced"]:
            latest[r["event_id"]] = r
    groups = {}
    for r in latest.values():
        if r["created_at"] is None:
            continue
        hour = r["created_at"].replace(minute=0, second=0, microsecond=0)
        code = (r["event_type"] or "").strip().lower() or "unknown"
        events, users = groups.setdefault((hour, code), [0, set()])
        groups[(hour, code)][0] += 1
        if r["user_id"]:
            users.add(r["user_id"])
    return canonical_rows([(h, c, n, len(u)) for (h, c), (n, u) in groups.items()])


def test_hourly_counts_follow_resyncs_and_late_rows(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    source = _land(table(spark, "raw_events", FIRST), scratch, 0)
    event_type_hourly(spark, source, store, f"{scratch}/ckpt")
    _land(table(spark, "raw_events", SECOND), scratch, 1)
    got = event_type_hourly(spark, source, store, f"{scratch}/ckpt")
    assert canonical_rows(got.collect()) == _brute_hourly(FIRST + SECOND)


def test_funnel_counts_each_event_once(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    source = _land(table(spark, "raw_events", FIRST), scratch, 0)
    product_funnel(spark, source, store, f"{scratch}/ckpt")
    _land(table(spark, "raw_events", SECOND), scratch, 1)
    got = {r.product_id: tuple(r)[1:] for r in product_funnel(spark, source, store, f"{scratch}/ckpt").collect()}
    # p1: e1 now a cart add by u3, e2 by u1, e4 by an empty user; p2: views e5 and the deleted,
    # timeless e6 (deleted events count; e3's untidy type does not).
    assert got == {"p1": (0, 3, 2), "p2": (2, 0, 0)}


def test_a_batch_adds_only_what_it_changes(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    many = [_event(f"m{i}", "page_view", f"u{i}", "p1", "2024-01-01 10:00", "2024-01-01 11:00") for i in range(40)]
    source = _land(table(spark, "raw_events", many), scratch, 0)
    event_type_hourly(spark, source, store, f"{scratch}/ckpt")
    before = store.version("silver", "event_users_by_hour")
    moved = {**many[0], "created_at": ts("2021-05-05 05:30"), "_fivetran_synced": ts("2024-02-01 00:00")}
    _land(table(spark, "raw_events", [moved, many[1], many[2]]), scratch, 1)
    got = event_type_hourly(spark, source, store, f"{scratch}/ckpt")
    after = store.version("silver", "event_users_by_hour")
    assert after["parts"][:-1] == before["parts"] and after["parts"][-1]["rows"] == 2
    assert canonical_rows(got.collect()) == _brute_hourly([*many, moved])


def test_state_is_dealt_to_the_tasks_that_run_at_once_and_kept_on_disk(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        source = _land(table(spark, "raw_events", FIRST), scratch, 0)
        product_funnel(spark, source, TableStore(spark, f"{scratch}/tables"), f"{scratch}/ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in Path(f"{scratch}/ckpt/state/0").iterdir() if p.name.isdigit()]
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert all(list(p.glob("*.changelog")) for p in partitions)


def _step(eid, kind, order, created, synced):
    return {**_event(eid, kind, "u1", None, created, synced), "order_id": order}


def test_shipments_in_any_order_of_arrival(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    arrivals = [
        [_step("s1", "package_shipped", "o1", "2024-01-03 12:00", "2024-01-04 00:00"), _step("c2", "checkout", "o2", "2024-01-01 00:00", "2024-01-01 01:00"),
         _step("s3", "package_shipped", "o3", None, "2024-01-01 01:00"), _step("x", "Checkout", "o4", "2024-01-01 00:00", "2024-01-01 01:00")],
        [_step("c1", "checkout", "o1", "2024-01-02 00:00", "2024-01-05 00:00"), _step("c1b", "checkout", "o1", "2024-01-02 06:00", "2024-01-05 00:00"),
         _step("s2", "package_shipped", "o2", "2023-12-31 23:30", "2024-01-05 00:00")],
        # The earliest checkout is corrected to a page view, so the later one counts.
        [_step("c1", "page_view", "o1", "2024-01-02 00:00", "2024-01-06 00:00")],
    ]
    for n, rows in enumerate(arrivals):
        source = _land(table(spark, "raw_events", rows), scratch, n)
        got = order_shipment(spark, source, store, f"{scratch}/ckpt")
    assert {r.order_id: (r.checkout_at is None, r.state, r.hours_to_ship) for r in got.collect()} == {
        "o1": (False, "shipped", 30.0), "o2": (False, "shipped", -0.5), "o3": (True, "shipped", None)}


def _order(oid, status, synced, deleted=None):
    return {"order_id": oid, "status": status, "_fivetran_synced": ts(synced), "_fivetran_deleted": deleted,
            "created_at": ts("2024-01-01 00:00")}


@pytest.mark.parametrize("batch_size", [1, 2])
def test_order_merge_keeps_the_latest_sync_whatever_the_arrival_order(spark, scratch, batch_size):
    store = TableStore(spark, f"{scratch}/tables")
    arrivals = [
        [_order("o1", "shipped", "2024-01-02 00:00"), _order("o2", "preparing", "2024-01-01 00:00")],
        [_order("o1", "preparing", "2024-01-01 00:00"), _order("o2", "preparing", "2024-01-03 00:00", False),
         _order("o3", "preparing", "2024-01-01 00:00", True)],
        [_order("o3", "shipped", "2024-01-02 00:00"), _order("o2", "shipped", "2024-01-02 00:00")],
    ]
    source = None
    for n, rows in enumerate(arrivals):
        source = _land(table(spark, "raw_orders", rows), scratch, n)
        got = merge_order_stream(spark, source, store, f"{scratch}/ckpt", max_files_per_trigger=batch_size)
    assert sorted((r.order_id, r.status) for r in got.collect()) == [("o1", "shipped"), ("o3", "shipped")]


def test_a_correction_replaces_what_earlier_batches_counted(spark, scratch):
    """Several newer versions in one micro-batch take back the one counted before, once, and older ones change nothing."""
    store = TableStore(spark, f"{scratch}/tables")
    at = lambda hour, synced: _event("e1", "page_view", "u1", "p1", f"2024-01-01 {hour}:00", synced)
    arrivals = [[at("01", "2024-01-02 00:00")], [at("03", "2024-01-04 00:00"), at("02", "2024-01-03 00:00")], [at("04", "2024-01-02 12:00")]]
    for n, rows in enumerate(arrivals):
        source = _land(table(spark, "raw_events", rows), scratch, n)
        got = event_type_hourly(spark, source, store, f"{scratch}/ckpt")
    assert canonical_rows(got.collect()) == _brute_hourly([row for rows in arrivals for row in rows])
    plan = spark.read.parquet(source)
    changes = changes_of_latest(plan, "event_id", "_fivetran_synced", F.struct("event_type"))
    assert "Python" not in changes._jdf.queryExecution().executedPlan().toString()
