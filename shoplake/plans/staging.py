"""Silver layer: the fourteen staging tables.

Each function maps raw (or staged) DataFrames to one staging table. Staging
copies, types and keys the rows; it does not de-duplicate. Only users,
products, promotions and the carrier list drop soft-deleted rows; addresses,
orders, order lines and events keep them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import (
    blank_to_null,
    is_live,
    normalize_code,
    stock_flag,
    strip_house_number,
    surrogate_key,
    utc_date,
)
from shoplake.lazy import LazyTables
from shoplake.schemas import DELETED, SYNCED

NO_PROMO_ID = "NO_PROMO"
NO_PROMO_DESC = "no promo"
NO_PROMO_STATUS = "inactive"


def _sync() -> F.Column:
    return F.col(SYNCED).alias("date_load")


def stg_addresses(raw_addresses: DataFrame) -> DataFrame:
    """Every raw address row, with the street line cleaned and the hierarchy keyed."""
    return raw_addresses.select(
        "address_id",
        F.col("zipcode").cast("string").alias("zipcode"),
        strip_house_number("address").alias("address_line"),
        "country",
        "state",
        surrogate_key("country").alias("country_sk"),
        surrogate_key("country", "state").alias("state_sk"),
        surrogate_key("country", "state", "zipcode").alias("zipcode_sk"),
        _sync(),
    )


def stg_country(raw_addresses: DataFrame) -> DataFrame:
    """Distinct raw country values (NULL once), as stored."""
    return (
        raw_addresses.select("country").distinct()
        .select(surrogate_key("country").alias("country_sk"), F.col("country").alias("desc_country"))
    )


def stg_state(raw_addresses: DataFrame) -> DataFrame:
    """Distinct raw (country, state) pairs, keyed under their country."""
    return (
        raw_addresses.select("country", "state").distinct()
        .select(
            surrogate_key("country", "state").alias("state_sk"),
            F.col("state").alias("desc_state"),
            surrogate_key("country").alias("country_sk"),
        )
    )


def stg_zipcode(raw_addresses: DataFrame) -> DataFrame:
    """Distinct raw (zipcode, country, state) triples, keyed under state and country."""
    return (
        raw_addresses.select(F.col("zipcode").cast("string").alias("zipcode"), "country", "state").distinct()
        .select(
            surrogate_key("country", "state", "zipcode").alias("zipcode_sk"),
            F.col("zipcode").alias("desc_zipcode"),
            surrogate_key("country", "state").alias("state_sk"),
            surrogate_key("country").alias("country_sk"),
        )
    )


def stg_users(raw_users: DataFrame) -> DataFrame:
    """Live raw user rows, typed and keyed; repeated users are kept."""
    return raw_users.where(is_live()).select(
        "user_id",
        "first_name",
        "last_name",
        "email",
        "phone_number",
        "address_id",
        F.col("total_orders").cast("decimal(12,0)").alias("total_orders"),
        F.col("created_at").alias("user_created_at"),
        F.col("updated_at").alias("user_updated_at"),
        _sync(),
        surrogate_key("user_id").alias("user_sk"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Live raw product versions with price, inventory and a stock flag."""
    return raw_products.where(is_live()).select(
        surrogate_key("product_id").alias("product_sk"),
        "product_id",
        F.col("name").alias("product_name"),
        F.col("price").cast("decimal(12,2)").alias("product_price"),
        F.col("inventory").cast("decimal(12,0)").alias("inventory"),
        stock_flag("inventory").alias("is_in_stock"),
        _sync(),
    )


def stg_promos(raw_promos: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Live raw promotion versions plus one constant no-promotion row stamped ``as_of``."""
    staged = raw_promos.where(is_live()).select(
        "promo_id",
        F.col("promo_id").alias("promo_desc"),
        F.col("discount").cast("decimal(12,2)").alias("promo_value"),
        F.col("status").alias("promo_status"),
        surrogate_key("promo_id").alias("promo_sk"),
        surrogate_key("status").alias("promo_status_sk"),
        _sync(),
    )
    spark = raw_promos.sparkSession
    no_promo = spark.range(1).select(
        F.lit(NO_PROMO_ID).alias("promo_id"),
        F.lit(NO_PROMO_DESC).alias("promo_desc"),
        F.lit(0).cast("decimal(12,2)").alias("promo_value"),
        F.lit(NO_PROMO_STATUS).alias("promo_status"),
        surrogate_key(F.lit(NO_PROMO_ID)).alias("promo_sk"),
        surrogate_key(F.lit(NO_PROMO_STATUS)).alias("promo_status_sk"),
        instant(as_of).alias("date_load"),
    )
    return staged.unionByName(no_promo)


def stg_promo_status(stg_promos_df: DataFrame) -> DataFrame:
    """Distinct non-NULL staged promotion statuses, as written."""
    return (
        stg_promos_df.where(F.col("promo_status").isNotNull()).select("promo_status").distinct()
        .select(surrogate_key("promo_status").alias("promo_status_sk"), F.col("promo_status").alias("promo_status_code"))
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Every raw order row (all states, copies and deleted rows), typed and keyed."""
    code = normalize_code("shipping_service")
    return raw_orders.select(
        "order_id",
        code.alias("shipping_service_code"),
        surrogate_key(code).alias("shipping_service_id"),
        F.col("shipping_cost").cast("decimal(12,2)").alias("shipping_cost"),
        "address_id",
        F.col("created_at").alias("order_created_at"),
        F.coalesce(F.col("promo_id"), F.lit(NO_PROMO_ID)).alias("promo_id"),
        "estimated_delivery_at",
        F.col("order_cost").cast("decimal(12,2)").alias("order_cost"),
        "user_id",
        F.col("order_total").cast("decimal(12,2)").alias("order_total"),
        "delivered_at",
        "tracking_id",
        "status",
        surrogate_key("status").alias("order_status_id"),
        _sync(),
    )


def stg_order_status(stg_orders_df: DataFrame) -> DataFrame:
    """Distinct normalised order statuses of the staged orders."""
    return (
        stg_orders_df.select(normalize_code("status").alias("code")).distinct()
        .select(
            surrogate_key("code").alias("order_status_sk"),
            F.col("code").alias("order_status_code"),
            F.col("code").alias("order_status_desc"),
        )
    )


def stg_shipping_service(raw_orders: DataFrame) -> DataFrame:
    """Distinct normalised carriers of live raw orders, always including 'unknown'."""
    spark = raw_orders.sparkSession
    codes = (
        raw_orders.where(is_live()).select(normalize_code("shipping_service").alias("code"))
        .unionByName(spark.range(1).select(F.lit("unknown").alias("code")))
        .distinct()
    )
    return codes.select(
        surrogate_key("code").alias("shipping_service_sk"),
        F.col("code").alias("shipping_service_id"),
        F.col("code").alias("shipping_service_name"),
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Every raw order line row, keyed on (order_id, product_id)."""
    return raw_order_items.select(
        surrogate_key("order_id", "product_id").alias("order_items_id"),
        "order_id",
        "product_id",
        F.col("quantity").cast("int").alias("quantity"),
        _sync(),
    )


def stg_events(raw_events: DataFrame) -> DataFrame:
    """Every raw event row with its UTC date, a cleaned URL and the raw type's key."""
    return raw_events.select(
        "event_id",
        "user_id",
        "product_id",
        "order_id",
        "session_id",
        F.col("created_at").alias("event_created_at"),
        utc_date("created_at").alias("event_date"),
        blank_to_null("page_url").alias("page_url"),
        "event_type",
        surrogate_key("event_type").alias("event_type_sk"),
        F.col(DELETED).alias("date_deleted"),
        _sync(),
    )


def stg_event_type(stg_events_df: DataFrame) -> DataFrame:
    """Distinct normalised event types of the staged events."""
    return (
        stg_events_df.select(normalize_code("event_type").alias("code")).distinct()
        .select(surrogate_key("code").alias("event_type_sk"), F.col("code").alias("event_type_code"))
    )


def instant(value: dt.datetime) -> F.Column:
    """A timestamp literal for an aware datetime (naive values are read as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def all_staging(raw: dict[str, DataFrame], as_of: dt.datetime) -> LazyTables:
    """All fourteen staging tables over full raw tables (a first run), built on first use."""
    t = LazyTables()
    t.define("stg_addresses", lambda: stg_addresses(raw["raw_addresses"]))
    t.define("stg_country", lambda: stg_country(raw["raw_addresses"]))
    t.define("stg_state", lambda: stg_state(raw["raw_addresses"]))
    t.define("stg_zipcode", lambda: stg_zipcode(raw["raw_addresses"]))
    t.define("stg_users", lambda: stg_users(raw["raw_users"]))
    t.define("stg_products", lambda: stg_products(raw["raw_products"]))
    t.define("stg_promos", lambda: stg_promos(raw["raw_promos"], as_of))
    t.define("stg_promo_status", lambda: stg_promo_status(t["stg_promos"]))
    t.define("stg_orders", lambda: stg_orders(raw["raw_orders"]))
    t.define("stg_order_status", lambda: stg_order_status(t["stg_orders"]))
    t.define("stg_shipping_service", lambda: stg_shipping_service(raw["raw_orders"]))
    t.define("stg_order_items", lambda: stg_order_items(raw["raw_order_items"]))
    t.define("stg_events", lambda: stg_events(raw["raw_events"]))
    t.define("stg_event_type", lambda: stg_event_type(t["stg_events"]))
    return t
