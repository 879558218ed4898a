"""Rows that need no other row stay where they are: latest versions and surrogate keys without shuffling whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake.functions.columns import surrogate_key
from shoplake.jobs import Warehouse
from shoplake.operators import dedup
from shoplake.plans import dimensions, facts
from shoplake.plans.staging import stg_events
from shoplake.sources.storage import TableStore
from tests.compare import canonical_rows
from tests.rows import table, ts


def _events(spark):
    rows = [{"event_id": f"e{i}", "user_id": f"u{i % 7}", "_fivetran_synced": ts("2024-01-01 00:00")} for i in range(40)]
    rows += [{"event_id": f"e{i}", "user_id": None, "_fivetran_synced": ts(f"2024-01-0{day} 00:00")} for i in range(3) for day in (3, 2)]
    return stg_events(table(spark, "raw_events", rows))


def test_only_repeated_events_are_shuffled(spark, monkeypatch):
    events = _events(spark)
    latest = facts.latest_events(events)
    wanted = canonical_rows(dedup.latest_per_key(events, ["event_id"], "date_load", facts.EVENT_COLUMNS).collect())
    assert canonical_rows(latest.collect()) == wanted and len(wanted) == 40
    single = latest._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "LeftAnti" in single and "Aggregate [event_id" not in single
    monkeypatch.setattr(dedup, "REPEATED_KEYS", 2)
    assert canonical_rows(facts.latest_events(events).collect()) == wanted


def test_keys_of_a_large_dimension_are_resolved_by_what_it_lacks(spark, monkeypatch):
    users = spark.createDataFrame([(f"u{i}",) for i in range(5)] + [("",)], "user_id string").withColumn("user_sk", surrogate_key("user_id"))
    events = _events(spark).select("event_id", "user_id")
    wanted = canonical_rows(dimensions.lookup(events, users, "user_id", "user_id", "user_sk").collect())
    lacking = dimensions.unmatched(users, "user_id", F.col("user_id"), events)
    assert sorted(r.user_id for r in lacking.values.collect()) == ["u5", "u6"]
    assert canonical_rows(dimensions.lookup(events, lacking, "user_id", "user_id", "user_sk").collect()) == wanted
    monkeypatch.setattr(dimensions, "BROADCAST_ROWS", 1)
    assert dimensions.unmatched(users, "user_id", F.col("user_id"), events) is users


def test_folding_sends_the_few_replaced_keys_to_the_stored_rows(spark, scratch, monkeypatch):
    store, plans = TableStore(spark, scratch), []
    rows = lambda keys, version: spark.createDataFrame([(k, version) for k in keys], "id string, version int")
    store.upsert("gold", "t", rows([*map(str, range(40)), None], 1), ["id"])
    store.upsert("gold", "t", rows(["3", "new", None], 2), ["id"])
    write = TableStore._write_part
    monkeypatch.setattr(TableStore, "_write_part", lambda self, layer, table, df, load_col: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or write(self, layer, table, df, load_col))
    before = canonical_rows(store.read("gold", "t").collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store.fold("gold", "t")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert canonical_rows(store.read("gold", "t").collect()) == before and len(before) == 43
    assert "BroadcastHashJoin" in plans[0]  # without automatic broadcasts, only the keys that are sent on purpose give one


def test_order_lines_are_keyed_by_what_large_dimensions_lack(spark):
    at = {"_fivetran_synced": ts("2024-01-01 00:00")}
    raw = {t: table(spark, t, []) for t in ("raw_promos", "raw_events")} | {
        "raw_users": table(spark, "raw_users", [{"user_id": u, **at} for u in ("u1", "u2")]),
        "raw_addresses": table(spark, "raw_addresses", [{"address_id": "a1", **at}]),
        "raw_products": table(spark, "raw_products", [{"product_id": "p1", **at}]),
        "raw_orders": table(spark, "raw_orders", [{"order_id": f"o{i}", "user_id": u, "address_id": a, **at} for i, (u, a) in enumerate([("u1", "a1"), ("gone", None), (None, "gone")])]),
        "raw_order_items": table(spark, "raw_order_items", [{"order_id": f"o{i}", "product_id": p, "quantity": 1, **at} for i in range(4) for p in ("p1", "gone")]),
    }
    warehouse = Warehouse(spark, raw)
    assert all(isinstance(warehouse.line_dims[t], dimensions.Unmatched) for t in ("dim_users", "dim_addresses", "dim_products"))
    wanted = canonical_rows(facts.fact_order_items(warehouse.allocated, warehouse.headers, warehouse.dims).collect())
    assert canonical_rows(warehouse.fact_order_items.collect()) == wanted and len(wanted) == 8
