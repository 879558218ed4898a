"""Declared schemas of the seven raw tables that the replication connector lands.

Every column is nullable so that data checks can see bad rows. Each table ends
with the connector's soft-delete marker and load time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DELETED = "_fivetran_deleted"
SYNCED = "_fivetran_synced"

_S, _TS, _B, _I = StringType(), TimestampType(), BooleanType(), IntegerType()
_MONEY, _COUNT = DecimalType(12, 2), DecimalType(12, 0)

_CONNECTOR_COLUMNS = [(DELETED, _B), (SYNCED, _TS)]

# Declared business columns of each raw table, in stored order.
RAW_COLUMNS: dict[str, list[tuple[str, DataType]]] = {
    "raw_addresses": [("address_id", _S), ("zipcode", _S), ("address", _S), ("state", _S), ("country", _S)],
    "raw_users": [
        ("user_id", _S), ("updated_at", _TS), ("address_id", _S), ("last_name", _S), ("created_at", _TS),
        ("phone_number", _S), ("total_orders", _COUNT), ("first_name", _S), ("email", _S),
    ],
    "raw_products": [("product_id", _S), ("price", _MONEY), ("name", _S), ("inventory", _COUNT)],
    "raw_promos": [("promo_id", _S), ("discount", _MONEY), ("status", _S)],
    "raw_orders": [
        ("order_id", _S), ("shipping_service", _S), ("shipping_cost", _MONEY), ("address_id", _S),
        ("created_at", _TS), ("promo_id", _S), ("estimated_delivery_at", _TS), ("order_cost", _MONEY),
        ("user_id", _S), ("order_total", _MONEY), ("delivered_at", _TS), ("tracking_id", _S), ("status", _S),
    ],
    "raw_order_items": [("order_id", _S), ("product_id", _S), ("quantity", _I)],
    "raw_events": [
        ("event_id", _S), ("page_url", _S), ("event_type", _S), ("user_id", _S), ("product_id", _S),
        ("session_id", _S), ("created_at", _TS), ("order_id", _S),
    ],
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# The business key of each raw table: the first column, and the pair for order lines.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "raw_addresses": ("address_id",),
    "raw_users": ("user_id",),
    "raw_products": ("product_id",),
    "raw_promos": ("promo_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "product_id"),
    "raw_events": ("event_id",),
}


def raw_schema(table: str) -> StructType:
    """The full declared schema of a raw table, connector columns included."""
    return StructType([StructField(n, t, True) for n, t in RAW_COLUMNS[table] + _CONNECTOR_COLUMNS])
