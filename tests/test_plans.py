"""Plan shape: no Python in the hot path, no cartesian products, filters and projections reach the scan."""

from __future__ import annotations

import pytest

from shoplake import jobs
from shoplake.operators.incremental import incremental_filter
from shoplake.plans.staging import stg_country
from shoplake.sources.raw import read_raw, raw_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["int_order_items_promos", "fact_order_items", "fact_events", "dim_products"])
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    """Of the plans that build the tables, not of the scans that read stored ones."""
    plan = _plan(jobs.Warehouse.from_dir(spark, small_dir).tables()[name])
    assert "Join" in plan or name == "dim_products"
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan
    # A constant one-row side (the no-promotion member) becomes an existence check, never a pairing of rows.
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "LeftAnti" in line or "LeftSemi" in line, line


def test_incremental_filter_is_pushed_into_the_scan(spark, small_dir):
    events = read_raw(spark, raw_path(small_dir, "raw_events"), "raw_events")
    plan = _plan(incremental_filter(events, 1_700_000_000_000_000, "_fivetran_synced"))
    assert "PushedFilters: [IsNotNull(_fivetran_synced), GreaterThan(_fivetran_synced" in plan


def test_code_tables_read_only_their_columns(spark, small_dir):
    plan = _plan(stg_country(read_raw(spark, raw_path(small_dir, "raw_addresses"), "raw_addresses")))
    assert "ReadSchema: struct<country:string>" in plan
