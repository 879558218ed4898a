"""A hand-worked example: three orders, four products and a few events (made-up rows).

The expected amounts were derived by hand from the allocation rules: units at
8 places, lines at 2 (4 in the fact), each rounded half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from shoplake.jobs import Warehouse
from tests.rows import money, tables, ts

T = ts("2024-02-01 00:00")


def _order(order_id, carrier, shipping, cost, total, promo, created, estimated, delivered):
    return {
        "order_id": order_id, "shipping_service": carrier, "shipping_cost": money(shipping), "address_id": "a1",
        "created_at": ts(created), "promo_id": promo, "estimated_delivery_at": estimated and ts(estimated),
        "order_cost": money(cost), "user_id": "u1", "order_total": money(total),
        "delivered_at": delivered and ts(delivered), "tracking_id": f"t-{order_id}", "status": "delivered",
        "_fivetran_synced": T,
    }


def _event(n, product, kind):
    return {"event_id": f"e{n}", "page_url": "https://shop.example/p", "event_type": kind, "user_id": "u1",
            "product_id": product, "session_id": "s1", "created_at": ts("2024-01-01 10:00"), "_fivetran_synced": T}


@pytest.fixture(scope="module")
def warehouse(spark):
    lines = [("o1", "p1", 1), ("o1", "p2", 1), ("o1", "p3", 1), ("o2", "p1", 3), ("o2", "p2", 3), ("o3", "p1", 0)]
    events = ([_event(i, "p1", "page_view") for i in range(4)] + [_event(4, "p1", "add_to_cart"),
              _event(5, "p1", "add_to_cart"), _event(6, "p1", " Page_View "), _event(7, "p2", "add_to_cart"),
              _event(8, "p4", "page_view")])
    raw = tables(spark, {
        "raw_addresses": [{"address_id": "a1", "zipcode": "10001", "address": "1 Main Street", "state": "Northa",
                           "country": "Varland", "_fivetran_synced": T}],
        "raw_users": [{"user_id": "u1", "first_name": "Ana", "last_name": "Lee", "email": "u1@example.com",
                       "created_at": T, "updated_at": T, "address_id": "a1", "_fivetran_synced": T}],
        "raw_products": [
            {"product_id": p, "price": money("10.00"), "name": p, "inventory": Decimal(5), "_fivetran_synced": T,
             "_fivetran_deleted": True if p == "p3" else None}
            for p in ("p1", "p2", "p3", "p4")],
        "raw_promos": [{"promo_id": "SAVE", "discount": money("5.00"), "status": "inactive", "_fivetran_synced": T}],
        "raw_orders": [
            _order("o1", " AIR ", "10.00", "100.00", "105.00", "SAVE", "2024-01-01 23:59", "2024-01-03 00:00",
                   "2024-01-02 00:01"),
            _order("o2", "air", "0.05", "60.00", "60.05", None, "2024-01-02 10:00", "2024-01-04 10:00",
                   "2024-01-05 09:00"),
            _order("o3", None, "4.00", "0.00", "4.00", "", "2019-12-31 12:00", None, None),
        ],
        "raw_order_items": [{"order_id": o, "product_id": p, "quantity": q, "_fivetran_synced": T} for o, p, q in lines],
        "raw_events": events,
    })
    return Warehouse(spark, raw, T)


def test_line_amounts(warehouse):
    got = {(r.order_id, r.product_id): r for r in warehouse.allocated.collect()}
    o1 = got[("o1", "p1")]
    assert (o1.shipping_cost_line, o1.order_cost_line, o1.order_total_line, o1.promo_amount_line) == (
        Decimal("3.33"), Decimal("33.33"), Decimal("35.00"), Decimal("1.67"))
    assert o1.shipping_cost_unit == Decimal("3.33333333")
    o2 = got[("o2", "p1")]
    assert (o2.shipping_cost_line, o2.order_cost_line, o2.order_total_line, o2.promo_amount_line) == (
        Decimal("0.02"), Decimal("30.00"), Decimal("30.02"), Decimal("0.00"))
    o3 = got[("o3", "p1")]
    assert (o3.shipping_cost_line, o3.order_cost_line, o3.order_total_line) == (None, None, None)
    assert o3.promo_amount_unit == Decimal(0) and o3.promo_amount_line == Decimal("0.00")


def test_fact_lines(warehouse):
    got = {(r.order_id, r.product_sk is None): r for r in warehouse.fact_order_items.collect()}
    o1 = got[("o1", False)]
    assert (o1.order_cost_line, o1.order_total_line) == (Decimal("33.3333"), Decimal("35.0000"))
    o2 = got[("o2", False)]
    assert (o2.order_cost_line, o2.order_total_line) == (Decimal("30.0000"), Decimal("30.0250"))
    o3 = got[("o3", False)]
    assert o3.promo_sk is None and o3.order_date is None and o3.order_total_line is None
    assert got[("o1", True)].product_sk is None  # the deleted product does not resolve


def test_product_conversion(warehouse):
    rows = {r.product_id: r for r in warehouse.mart_product_conversion().collect()}
    p1, p2, p4, none = rows["p1"], rows["p2"], rows["p4"], rows[None]
    assert (p1.page_view_events, p1.add_to_cart_events, p1.add_to_cart_users) == (4, 2, 1)
    assert (p1.purchase_orders, p1.purchase_quantity, p1.purchase_revenue) == (3, 4, Decimal("65.0250"))
    assert (p1.view_to_add_to_cart_rate, p1.add_to_cart_to_purchase_rate) == (0.5, 1.5)
    assert (p2.page_view_events, p2.add_to_cart_events, p2.purchase_orders, p2.purchase_quantity) == (0, 1, 2, 4)
    assert p2.view_to_add_to_cart_rate is None and p2.add_to_cart_to_purchase_rate == 2.0
    assert (p4.page_view_events, p4.view_to_add_to_cart_rate, p4.add_to_cart_to_purchase_rate) == (1, 0.0, None)
    assert (none.purchase_orders, none.purchase_quantity, none.purchase_revenue) == (0, 0, Decimal(0))
    ranks = {k: (r.rank_by_quantity, r.rank_by_revenue, r.rank_by_view_to_cart_rate) for k, r in rows.items()}
    assert ranks == {"p1": (1, 1, 1), "p2": (2, 2, 3), "p4": (3, 3, 2), None: (4, 4, 4)}


def test_shipping_performance(warehouse):
    rows = {r.shipping_service_id: r for r in warehouse.mart_shipping_performance().collect()}
    air, unknown = rows["air"], rows["unknown"]
    assert (air.orders_count, air.revenue_total, air.shipping_cost_total) == (2, Decimal("165.0500"), Decimal("10.05"))
    assert air.avg_shipping_cost_pct == pytest.approx(0.04803537, abs=1e-8)
    assert (air.avg_days_to_deliver, air.on_time_rate, air.rank_by_orders) == (2.0, 0.5, 1)
    assert (unknown.orders_count, unknown.revenue_total, unknown.shipping_cost_total) == (1, None, Decimal("4.00"))
    assert (unknown.avg_days_to_deliver, unknown.on_time_rate, unknown.rank_by_orders) == (None, None, 2)
