"""Gold layer: the order line fact and the web event fact.

Surrogate keys are resolved by lookup against the dimensions, so a natural key
that a dimension lacks gives NULL (hashing the fact's own column would not).
The date key is the UTC date when the calendar holds it, else NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import in_calendar
from shoplake.functions.columns import round_to, utc_date
from shoplake.operators.dedup import latest_of_few_repeated
from shoplake.plans.dimensions import Dimension, lookup

FACT_ORDER_ITEMS_COLUMNS = [
    "order_items_id", "user_sk", "product_sk", "promo_sk", "order_status_sk", "address_sk", "shipping_service_sk",
    "order_date", "order_id", "quantity", "order_total_quantity", "shipping_cost_order", "shipping_cost_line",
    "promo_amount_line", "order_cost_line", "order_total_line", "order_created_at", "estimated_delivery_at",
    "delivered_at", "tracking_id", "date_load",
]

FACT_EVENTS_COLUMNS = [
    "event_id", "user_sk", "product_sk", "event_type_sk", "user_id", "product_id", "order_id", "session_id",
    "page_url", "event_type", "event_date", "event_created_at", "date_load",
]

EVENT_COLUMNS = [
    "event_id", "user_id", "product_id", "order_id", "session_id", "page_url", "event_type", "event_created_at",
    "date_load",
]

HEADER_COLUMNS = [
    "order_id", "user_id", "promo_id", "status", "address_id", "shipping_service_id", "order_created_at",
    "estimated_delivery_at", "delivered_at", "tracking_id", "date_load",
]


def fact_order_items(allocated: DataFrame, headers: DataFrame, dims: dict[str, Dimension]) -> DataFrame:
    """One row per allocated line with header attributes and resolved keys.

    ``headers`` is the latest staged row per order. Cost and total per line are
    recomputed at 4 places from the line's unit amounts.
    """
    header = headers.select(
        F.col("order_id").alias("h_order_id"),
        F.col("user_id").alias("h_user_id"),
        F.col("promo_id").alias("h_promo_id"),
        F.col("status").alias("h_status"),
        F.col("address_id").alias("h_address_id"),
        F.col("shipping_service_id").alias("h_shipping_service_id"),
        F.col("order_created_at"),
        F.col("estimated_delivery_at"),
        F.col("delivered_at"),
        F.col("tracking_id"),
    )
    # Keys of an order are resolved once for the order, not again for each of its lines.
    header = lookup(header, dims["dim_users"], "h_user_id", "user_id", "user_sk").drop("h_user_id")
    header = lookup(header, dims["dim_promos"], "h_promo_id", "promo_id", "promo_sk").drop("h_promo_id")
    header = lookup(header, dims["dim_order_status"], "h_status", "order_status_code", "order_status_sk").drop("h_status")
    header = lookup(header, dims["dim_addresses"], "h_address_id", "address_id", "address_sk").drop("h_address_id")
    header = lookup(header, dims["dim_shipping_service"], "h_shipping_service_id", "shipping_service_sk", "shipping_service_sk").drop("h_shipping_service_id")
    lines = allocated.select(
        "order_items_id", F.col("order_id").alias("line_order_id"), "product_id", "quantity", "order_total_quantity",
        "shipping_cost_order", "shipping_cost_line", "promo_amount_line", "order_cost_unit", "order_total_unit",
        "date_load",
    )
    df = lines.join(header, F.col("line_order_id") == F.col("h_order_id"), "left")
    df = lookup(df, dims["dim_products"], "product_id", "product_id", "product_sk")
    q = F.col("quantity").cast("int")
    return df.select(
        "order_items_id", "user_sk", "product_sk", "promo_sk", "order_status_sk", "address_sk", "shipping_service_sk",
        in_calendar(utc_date("order_created_at")).alias("order_date"),
        F.col("h_order_id").alias("order_id"),
        "quantity", "order_total_quantity", "shipping_cost_order", "shipping_cost_line", "promo_amount_line",
        round_to(F.col("order_cost_unit") * q, 4, 16).alias("order_cost_line"),
        round_to(F.col("order_total_unit") * q, 4, 16).alias("order_total_line"),
        "order_created_at", "estimated_delivery_at", "delivered_at", "tracking_id", "date_load",
    )


def latest_events(stg_events_df: DataFrame) -> DataFrame:
    """The latest staged row of each event, with the columns that the fact takes over."""
    return latest_of_few_repeated(stg_events_df, "event_id", "date_load", EVENT_COLUMNS)


def fact_events(events: DataFrame, dims: dict[str, Dimension]) -> DataFrame:
    """One row per event of ``events`` (one staged row per event) with resolved keys.

    The event type key matches only an already normalised raw type.
    """
    df = events.select(*EVENT_COLUMNS)
    df = lookup(df, dims["dim_users"], "user_id", "user_id", "user_sk")
    df = lookup(df, dims["dim_products"], "product_id", "product_id", "product_sk")
    df = lookup(df, dims["dim_event_type"], "event_type", "event_type_code", "event_type_sk")
    return df.select(
        "event_id", "user_sk", "product_sk", "event_type_sk", "user_id", "product_id", "order_id", "session_id",
        "page_url", "event_type", in_calendar(utc_date("event_created_at")).alias("event_date"), "event_created_at",
        "date_load",
    )
