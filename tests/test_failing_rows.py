"""The rows behind failed checks add up to what the reports count."""

from __future__ import annotations

from collections import Counter

import pytest

from shoplake import jobs
from shoplake.plans.checks import failing_rows
from tests.rows import tables, ts


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_copies_add_up_to_the_reports(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    rows = jobs.check_failing_rows(spark, raw_dir).collect()
    found = Counter()
    for row in rows:
        found[row.table_name, row.column_name, row.check_name] += row.copies
    want = {}
    for check, job in (("not_null", jobs.check_not_null_sources), ("no_empty_strings", jobs.check_no_empty_strings), ("positive_values", jobs.check_non_negative)):
        want |= {(r.table_name, r.column_name, check): r.failures for r in job(spark, raw_dir).collect() if r.failures}
    status = [r.occurrences for r in jobs.check_accepted_values(spark, raw_dir).collect() if (r.table_name, r.column_name) == ("raw_orders", "status")]
    if status:
        want["raw_orders", "status", "accepted_values"] = sum(status)
    assert found == want
    assert len({(r.table_name, r.column_name, r.check_name, r.row_id, r.line_product_id, r.synced_at) for r in rows}) == len(rows)


def test_failing_lines_name_their_product(spark):
    line = {"order_id": "o1", "product_id": "p1", "quantity": -1, "_fivetran_synced": ts("2024-01-01 00:00")}
    found = failing_rows(tables(spark, {"raw_order_items": [line, line, {**line, "product_id": None, "quantity": 1}]})).collect()
    assert {tuple(row)[:5] + (row.copies,) for row in found} == {
        ("raw_order_items", "quantity", "positive_values", "o1", "p1", 2),
        ("raw_order_items", "product_id", "not_null", "o1", None, 1), ("raw_order_items", "product_id", "no_empty_strings", "o1", None, 1)}
