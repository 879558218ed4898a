"""A check run stores its report and ends as failed exactly when a check fails; week bounds at year ends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.plans import checks, marts
from shoplake.functions.calendar import calendar_generate


@pytest.mark.parametrize("failures, fails", [(0, False), (3, True)])
def test_run_ends_as_its_report_says(spark, scratch, monkeypatch, failures, fails):
    # A made-up report of two checks, one with a planted fault or none.
    report = spark.createDataFrame([("t", "a", "unique", 0, "pass"), ("t", "b", "not_null", failures, "fail" if fails else "pass")],
                                   "table_name string, column_name string, check_name string, failures bigint, status string")
    monkeypatch.setattr(checks, "check_suite", lambda tables: report)
    path = f"{scratch}/report"
    if fails:
        with pytest.raises(checks.ChecksFailed):
            checks.run_check_suite({"t": report}, path)
    else:
        checks.run_check_suite({"t": report}, path)
    summary = checks.check_run_summary(spark.read.parquet(path), fails).first()
    assert tuple(summary) == ("t", 2, int(fails), failures, "failed" if fails else "passed")


def test_row_and_accepted_values_checks_share_one_scan_per_table(spark, monkeypatch):
    monkeypatch.setattr(checks, "DECLARED_CHECKS", {
        "stg_orders": {"not_null": ["order_id"], "accepted_values": [("status", ["sent"])]},
        "int_order_items_promos": {"not_null": ["order_items_id"]},
    })
    orders = spark.createDataFrame([("a", "sent", 5, 6, None), ("b", "lost", 5, 4, None), (None, "lost", 5, None, 4), ("c", "", None, 1, 1), ("d", None, 5, 5, 5)],
                                   "order_id string, status string, order_created_at int, estimated_delivery_at int, delivered_at int")
    amounts = ["shipping_cost_order", "shipping_cost_unit", "shipping_cost_line", "promo_amount_order", "promo_amount_unit", "promo_amount_line"]
    lines = spark.createDataFrame([("x", 0, 0, 0, 0, 0, None), ("y", None, None, -1, 0, 0, 0), (None, -1, 0, 0, 0, 0, -1)], ", ".join(["order_items_id string", *(f"{c} int" for c in amounts)]))
    report = checks.check_suite({"stg_orders": orders, "int_order_items_promos": lines})
    assert {tuple(r) for r in report.collect()} == {
        ("stg_orders", "order_id", "not_null", 1, "fail"), ("stg_orders", "status", "accepted_values", 2, "fail"), ("stg_orders", None, "temporal_coherence", 2, "fail"),
        ("int_order_items_promos", "order_items_id", "not_null", 1, "fail"), ("int_order_items_promos", None, "line_amounts", 2, "fail"),
    }
    assert report._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2


def test_weeks_around_year_ends(spark):
    day = dt.date
    lines = spark.createDataFrame([(day(2020, 12, 31), "a", 1), (day(2021, 1, 3), "b", 2), (day(2024, 12, 30), "c", 4), (None, "d", 8)],
                                  "order_date date, order_id string, quantity int").withColumn("order_total_line", F.lit(1).cast("decimal(16,4)"))
    got = {(r.calendar, r.week_start, r.week_end, r.iso_week, r.units) for r in marts.orders_by_calendar_week(lines, calendar_generate(spark)).collect()}
    assert got == {
        ("sunday", day(2020, 12, 27), day(2021, 1, 2), None, 1), ("sunday", day(2021, 1, 3), day(2021, 1, 9), None, 2),
        ("sunday", day(2024, 12, 29), day(2025, 1, 4), None, 4), ("sunday", None, None, None, 8),
        ("iso", day(2020, 12, 28), day(2021, 1, 3), 53, 3), ("iso", day(2024, 12, 30), day(2025, 1, 5), 1, 4), ("iso", None, None, None, 8),
    }
