"""Raw table reading with declared schemas, and source freshness grading (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.plans.checks import source_freshness
from shoplake.schemas import RAW_TABLES
from shoplake.sources.raw import SchemaMismatch, conform
from tests.rows import table, ts


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("p1", "1.00")], "product_id string, price string")
    with pytest.raises(SchemaMismatch):
        conform(df, "raw_products")


def test_value_that_cannot_take_its_type_fails(spark):
    good = table(spark, "raw_products", [{"product_id": "p1", "_fivetran_synced": ts("2024-01-01 00:00")}])
    bad = good.withColumn("price", F.lit("twelve"))
    with pytest.raises(Exception, match="cannot read twelve"):
        conform(bad, "raw_products").collect()
    castable = good.withColumn("price", F.lit("12.50"))
    assert str(conform(castable, "raw_products").first().price) == "12.50"


def test_freshness_errors_before_it_warns(spark):
    as_of = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    synced = {"raw_addresses": "2026-01-01 00:00", "raw_users": "2024-12-01 00:00", "raw_products": "2025-01-01 00:00"}
    raw = {t: table(spark, t, [{"_fivetran_synced": ts(synced[t])}] if t in synced else []) for t in RAW_TABLES}
    got = {r.table_name: (r.age_days, r.status) for r in source_freshness(raw, as_of).collect()}
    assert got["raw_addresses"] == (31.0, "pass")
    assert got["raw_users"][1] == "error" and got["raw_users"][0] > 400
    assert got["raw_products"] == (396.0, "pass")
    assert got["raw_events"] == (None, "error")
