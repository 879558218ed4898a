"""Customer scores, running totals and companions over small made-up sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplake.functions.calendar import calendar_generate
from shoplake.plans.sales_analysis import mart_stockout_demand, mart_user_value, products_bought_together, sales_to_date
from tests.rows import ts

LINES = "user_sk string, order_id string, product_sk string, order_date date, quantity int, order_total_line decimal(16,4)"


@pytest.fixture(autouse=True)
def checkpoints(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)


def _line(user, order, day=None, total="1", product="p"):
    return user, order, product, day, 1, Decimal(total)


def test_equal_values_share_a_score(spark):
    days = [None, None, *(dt.date(2024, 1, n) for n in (1, 1, 1, 2, 3))]
    lines = spark.createDataFrame([_line(f"u{i}", f"o{i}", day, str(i // 3)) for i, day in enumerate(days)], LINES)
    users = spark.createDataFrame([(f"u{i}", f"id{i}") for i in range(9)], "user_sk string, user_id string")
    got = {r.user_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in mart_user_value(lines, users).collect()}

    def score(values, value):
        return 1 + 5 * sum(v < value for v in values) // len(values)

    recency, money = [d or dt.date.min for d in days], [i // 3 for i in range(7)]
    assert got == {**{f"id{i}": (score(recency, recency[i]), 1, score(money, money[i])) for i in range(7)}, "id7": (None,) * 3, "id8": (None,) * 3}


def test_scores_without_buyers(spark):
    users = spark.createDataFrame([("u", "id")], "user_sk string, user_id string")
    row, = mart_user_value(spark.createDataFrame([], LINES), users).collect()
    assert (row.orders, row.units, row.revenue, row.monetary_score) == (0, 0, 0, None)


def test_totals_restart_with_their_period_and_find_the_year_before(spark):
    sales = [("2023-02-28", "5"), ("2023-12-31", "7"), ("2024-01-01", "1"), ("2024-02-29", "2"), ("2024-02-29", "3"), ("2024-04-01", "4")]
    lines = [_line("u", f"o{i}", dt.date.fromisoformat(day), total) for i, (day, total) in enumerate(sales)] + [_line("u", "x", None, "100")]
    got = {str(r.date_day): r for r in sales_to_date(spark.createDataFrame(lines, LINES), calendar_generate(spark)).collect()}
    assert len(got) == 399
    leap = got["2024-02-29"]
    assert (leap.orders, leap.month_to_date, leap.quarter_to_date, leap.year_to_date, leap.year_last_year) == (2, 5, 6, 6, 5)
    assert got["2023-12-31"].year_to_date == 12 and got["2023-12-31"].year_last_year is None
    assert (got["2024-03-01"].month_to_date, got["2024-04-01"].quarter_to_date) == (0, 4)


def test_companions_count_baskets_not_lines(spark):
    baskets = {"o1": "aabc", "o2": "ab", "o3": "a", "o4": "bc", None: "abcd"}
    lines = [_line("u", order, product=product) for order, products in baskets.items() for product in products]
    products = spark.createDataFrame([(p, p.upper()) for p in "abcd"], "product_sk string, product_id string")
    got = {(r.product_id, r.companion_id): r for r in products_bought_together(spark.createDataFrame(lines, LINES), products, 1).collect()}
    assert {pair: (r.orders_together, r.product_orders, r.companion_orders) for pair, r in got.items()} == {
        ("A", "B"): (2, 3, 3), ("B", "A"): (2, 3, 3), ("C", "B"): (2, 2, 3)}
    assert got["A", "B"].lift == got["B", "A"].lift == pytest.approx(2 / 3 / (3 / 4))


def test_events_meet_the_stock_of_their_time(spark):
    history = spark.createDataFrame(
        [("p", 3, ts("2024-01-02 00:00"), ts("2024-01-03 00:00")), ("p", 0, ts("2024-01-03 00:00"), ts("2024-01-04 00:00")),
         ("p", None, ts("2024-01-04 00:00"), None)], "product_id string, inventory int, valid_from timestamp, valid_to timestamp")
    times = ["2024-01-01 00:00", "2024-01-02 00:00", "2024-01-03 00:00", "2024-01-05 00:00"]
    events = [("p", "page_view", ts(t)) for t in times] + [("p", "page_view", None), ("q", "add_to_cart", ts(times[0])), (None, "page_view", ts(times[1]))]
    got = mart_stockout_demand(spark.createDataFrame(events, "product_id string, event_type string, event_created_at timestamp"), history)
    assert {r.product_id: tuple(r)[1:] for r in got.collect()} == {"p": (1, 2, 2, 0, 0, 0), "q": (0, 0, 0, 0, 0, 1)}
