"""The conversion mart over small facts that are made up for the tests."""

from __future__ import annotations

from shoplake.plans import marts


def _mart(spark):
    events = [("p1", "page_view", "u1"), ("p1", "page_view", None), ("p1", "add_to_cart", "u1"), ("p1", "add_to_cart", None), ("seen", "page_view", "u2"),
              ("clicked", "click", "u2"), (None, "page_view", "u3")]
    lines = [("p1", "o1", 2, "5.0000"), ("p1", "o1", None, None), ("sold", "o2", 1, "1.5000"), ("sold", None, 1, None), (None, "o3", 9, "9.0000"), (None, None, 1, "1.0000")]
    return marts.mart_product_conversion(
        spark.createDataFrame(events, "product_sk string, event_type string, user_sk string"),
        spark.createDataFrame(lines, "product_sk string, order_id string, quantity int, order_total_line string").selectExpr(
            "product_sk", "order_id", "quantity", "cast(order_total_line as decimal(16,4)) as order_total_line"),
        spark.createDataFrame([("p1", "1", "one"), ("seen", "2", "two"), ("idle", "3", "three")], "product_sk string, product_id string, product_name string"))


def test_products_with_events_or_purchases_and_one_row_for_lines_without_product(spark):
    found = {r.product_sk: (r.product_id, *r[3:8], float(r.purchase_revenue)) for r in _mart(spark).collect()}
    assert found == {"p1": ("1", 2, 2, 1, 1, 2, 5.0), "seen": ("2", 1, 0, 0, 0, 0, 0.0), "sold": (None, 0, 0, 0, 1, 2, 1.5), None: (None, 0, 0, 0, 0, 0, 0.0)}


def test_each_fact_is_read_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(marts, "add_row_numbers", lambda rows, rankings: plans.append(rows) or rows.selectExpr("*", *[f"1 as {name}" for name in rankings]))
    _mart(spark)
    assert plans[0]._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3  # events, lines and products
