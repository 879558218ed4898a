"""The warehouse refresh over stored tables: first run, repeat run, incremental run and restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.jobs import Warehouse
from shoplake.plans import histories
from shoplake.plans.refresh import TABLES, stored_tables, table_summary, warehouse_refresh
from shoplake.schemas import SYNCED
from shoplake.sources.raw import load_raw_tables
from shoplake.sources.storage import TableStore
from tests.compare import canonical_rows

AS_OF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
CUT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _contents(store: TableStore, names) -> dict:
    tables = stored_tables(store)
    return {n: canonical_rows(tables[n].collect()) for n in names}


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return load_raw_tables(spark, small_dir)


@pytest.fixture(scope="module")
def full(spark, raw):
    import tempfile
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    summary = warehouse_refresh(raw, store, AS_OF)
    return store, {r.table_name: (r.layer, r.rows) for r in summary.collect()}


def test_first_run_writes_every_table_with_its_rows(spark, raw, full):
    _, summary = full
    assert set(summary) == {t for t, _ in TABLES}
    expected = {name: df.count() for name, df in Warehouse(spark, raw, AS_OF).tables().items()}
    expected["product_price_history"] = histories.product_price_history(raw["raw_products"]).count()
    expected["promo_discount_history"] = histories.promo_discount_history(raw["raw_promos"]).count()
    assert {t: rows for t, (_, rows) in summary.items()} == expected
    assert summary["stg_events"][0] == "silver" and summary["fact_events"][0] == "gold"


def test_second_run_changes_nothing(spark, raw, full):
    store, summary = full
    names = ["stg_events", "stg_orders", "int_order_items_promos", "fact_order_items", "fact_events",
             "mart_product_conversion", "product_price_history", "promo_discount_history"]
    before = _contents(store, names)
    again = warehouse_refresh(raw, store, AS_OF)
    assert {r.table_name: (r.layer, r.rows) for r in again.collect()} == summary
    assert _contents(store, names) == before


def test_incremental_run_reaches_the_full_row_counts(spark, raw, full, scratch):
    _, summary = full
    store = TableStore(spark, scratch)
    older = {t: df.where(F.col(SYNCED) < F.lit(CUT)) for t, df in raw.items()}
    warehouse_refresh(older, store, CUT)
    after = {r.table_name: r.rows for r in table_summary(store).collect()}
    warehouse_refresh(raw, store, AS_OF)
    final = {r.table_name: r.rows for r in table_summary(store).collect()}
    assert after["stg_events"] < final["stg_events"]
    for table, (_, rows) in summary.items():
        if not table.startswith("mart_") and not table.endswith("_history"):
            assert final[table] == rows, table
    assert _contents(store, ["stg_events", "stg_orders", "stg_order_items"]) == _contents(
        full[0], ["stg_events", "stg_orders", "stg_order_items"])


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_at", [1, 17, 25])
def test_restart_after_a_stop_equals_an_uninterrupted_run(spark, raw, full, scratch, stop_at):
    store = TableStore(spark, scratch)
    published = []

    def stop(table):
        if len(published) == stop_at:
            raise Stop(table)
        published.append(table)

    with pytest.raises(Stop):
        warehouse_refresh(raw, store, AS_OF, before_publish=stop)
    names = ["stg_events", "stg_orders", "stg_order_items", "int_order_items_promos", "fact_order_items",
             "fact_events", "promo_discount_history"]
    restarted = warehouse_refresh(raw, store, AS_OF)
    assert {r.table_name: (r.layer, r.rows) for r in restarted.collect()} == full[1]
    assert _contents(store, names) == _contents(full[0], names)


def test_check_suite_agrees_with_the_separate_reports(spark, raw, full):
    from collections import Counter

    from shoplake.plans.checks import (
        DECLARED_CHECKS,
        check_not_null_sources,
        check_relationships_report,
        check_suite,
        check_unique_keys,
    )

    store, _ = full
    tables = {**raw, **stored_tables(store)}
    report = {(r.table_name, r.column_name, r.check_name): (r.failures, r.status) for r in check_suite(tables).collect()}
    assert len(report) == 251
    assert all((failures == 0) == (status == "pass") for failures, status in report.values())
    for r in check_not_null_sources(raw).collect():
        assert report[(r.table_name, r.column_name, "not_null")][0] == r.failures
    repeated = Counter(r.table_name for r in check_unique_keys(raw).collect())
    for table in raw:
        for col in DECLARED_CHECKS[table].get("unique", []):
            assert report[(table, col, "unique")][0] == repeated[table]
    for r in check_relationships_report(tables).collect():
        assert report[(r.child_table, r.child_column, "relationships")][0] == r.failures
    assert report[("product_price_history", "product_id", "unique")][0] == 0
