"""Order state and approximate analytics over the raw and built tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import hours_between, is_live, normalize_code
from shoplake.operators.dedup import latest_per_key
from shoplake.schemas import DELETED, SYNCED, raw_schema

ORDER_STATE_COLUMNS = [f.name for f in raw_schema("raw_orders").fields if f.name != DELETED]


def orders_latest_state(raw_orders: DataFrame) -> DataFrame:
    """Each order's most recently synced raw row, kept only when that row is live."""
    latest = latest_per_key(raw_orders, ["order_id"], SYNCED, [*ORDER_STATE_COLUMNS[:-1], DELETED, SYNCED])
    return latest.where(is_live()).select(*ORDER_STATE_COLUMNS)


def carrier_delivery_hours_quantiles(order_state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery hours per carrier.

    Over current orders that are delivered and have both times; negative
    durations are kept. ``percentile_approx`` keeps a bounded sketch per group,
    so a carrier with a third of all orders costs no more memory than a small one;
    at the default accuracy the returned values' ranks are within 1/10,000.
    """
    delivered = order_state.where(
        (F.col("status") == "delivered") & F.col("created_at").isNotNull() & F.col("delivered_at").isNotNull())
    hours = delivered.select(normalize_code("shipping_service").alias("carrier_code"),
                             hours_between("created_at", "delivered_at").alias("hours"))
    return hours.groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_q"),
    ).select("carrier_code", "orders", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def product_cart_users_approx(fact_events_df: DataFrame, log_registers: int = 12) -> DataFrame:
    """Approximate distinct cart users per product with one HyperLogLog sketch each.

    Same rows as the funnel's exact count (resolved product, type exactly
    'add_to_cart'). A sketch lists the users of a small group, which makes its count
    exact, and turns into 2^``log_registers`` registers (a few KB, standard error
    1.6 % at the default) only when it fills up. So the many products with few users
    cost little, and one with a third of all events no more than the others.
    """
    carts = fact_events_df.where(F.col("product_sk").isNotNull() & (F.col("event_type") == "add_to_cart"))
    return carts.groupBy("product_sk").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_sk", log_registers)).alias("add_to_cart_users_approx"))
