"""Jobs that store their table: where it lies, and that it equals the table planned in one piece."""

from __future__ import annotations

import pytest

from shoplake import jobs
from shoplake.plans.refresh import LAYER
from tests.compare import canonical_rows

STORED = [
    "stg_orders", "stg_order_items", "stg_events", "dim_addresses", "dim_event_type", "dim_order_status", "dim_products",
    "dim_promos", "dim_shipping_service", "dim_users", "int_order_items_promos", "fact_order_items", "fact_events",
    "mart_product_conversion", "mart_shipping_performance",
]


@pytest.fixture(scope="module")
def planned(spark, small_dir):
    return jobs.Warehouse.from_dir(spark, small_dir).tables()


@pytest.mark.parametrize("table", STORED)
def test_job_stores_its_table_and_returns_it(spark, small_dir, planned, table):
    result = getattr(jobs, table)(spark, small_dir)
    files = result.inputFiles()
    assert files and all(f"/dev/{LAYER[table]}/{table}/" in f for f in files)
    assert result.columns == planned[table].columns
    assert canonical_rows(result.collect()) == canonical_rows(planned[table].collect())


@pytest.mark.parametrize("table", ["product_price_history", "promo_discount_history"])
def test_history_jobs_store_their_versions(spark, small_dir, table):
    result = getattr(jobs, table)(spark, small_dir)
    assert result.count() > 0 and all(f"/dev/silver/{table}/" in f for f in result.inputFiles())
