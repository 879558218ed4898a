"""Gold layer: the eight dimensions, rebuilt in full on every run.

Dimensions with a business key keep the latest staged row of each key (by
load time); code tables are the staged code tables unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.calendar import calendar_generate
from shoplake.functions.columns import full_name, surrogate_key
from shoplake.operators.dedup import latest_per_key
from shoplake.lazy import LazyTables

#: Rows of a dimension, or of the values it lacks, that are sent to every executor; two keys a row make about 200 MB there.
BROADCAST_ROWS = 1_000_000


@dataclass
class Unmatched:
    """The natural keys of some rows that a large dimension lacks, in place of the dimension.

    A surrogate key is the hash of its natural key, so these few tell which rows get none.
    """

    values: DataFrame


Dimension = DataFrame | Unmatched


def dim_addresses(stg_addresses_df: DataFrame) -> DataFrame:
    """One row per address, deleted ones included, from its newest staged row."""
    latest = latest_per_key(stg_addresses_df, ["address_id"], "date_load",
                            ["address_id", "address_line", "zipcode", "state", "country", "date_load"])
    return latest.select(surrogate_key("address_id").alias("address_sk"), "address_id", "address_line", "zipcode",
                         "state", "country")


def dim_users(stg_users_df: DataFrame) -> DataFrame:
    """One row per live user, from its newest staged row, with a full name."""
    latest = latest_per_key(stg_users_df, ["user_id"], "date_load")
    return latest.select(
        "user_sk", "user_id", "user_created_at", "first_name", "last_name", "email", "phone_number", "address_id",
        full_name("first_name", "last_name").alias("user_full_name"),
    )


def dim_products(stg_products_df: DataFrame) -> DataFrame:
    """One row per product that has a live version: its newest live version."""
    latest = latest_per_key(stg_products_df, ["product_id"], "date_load")
    return latest.select("product_sk", "product_id", "product_name", "product_price", "is_in_stock")


def dim_promos(stg_promos_df: DataFrame) -> DataFrame:
    """One row per promotion with a live version, plus the no-promotion member."""
    latest = latest_per_key(stg_promos_df, ["promo_id"], "date_load")
    return latest.select("promo_sk", "promo_id", "promo_desc", "promo_value", "promo_status")


def dim_event_type(stg_event_type_df: DataFrame) -> DataFrame:
    return stg_event_type_df.select("event_type_sk", "event_type_code")


def dim_order_status(stg_order_status_df: DataFrame) -> DataFrame:
    return stg_order_status_df.select("order_status_sk", "order_status_code", "order_status_desc")


def dim_shipping_service(stg_shipping_service_df: DataFrame) -> DataFrame:
    return stg_shipping_service_df.select("shipping_service_sk", "shipping_service_id", "shipping_service_name")


def dim_date(spark: SparkSession) -> DataFrame:
    """The calendar from 2020-01-01 up to (not including) 2030-12-31."""
    return calendar_generate(spark)


def all_dimensions(spark: SparkSession, stg: dict[str, DataFrame]) -> LazyTables:
    """The eight dimensions over the staging tables, built on first use."""
    t = LazyTables()
    t.define("dim_addresses", lambda: dim_addresses(stg["stg_addresses"]))
    t.define("dim_date", lambda: dim_date(spark))
    t.define("dim_event_type", lambda: dim_event_type(stg["stg_event_type"]))
    t.define("dim_order_status", lambda: dim_order_status(stg["stg_order_status"]))
    t.define("dim_products", lambda: dim_products(stg["stg_products"]))
    t.define("dim_promos", lambda: dim_promos(stg["stg_promos"]))
    t.define("dim_shipping_service", lambda: dim_shipping_service(stg["stg_shipping_service"]))
    t.define("dim_users", lambda: dim_users(stg["stg_users"]))
    return t


def unmatched(dim: DataFrame, dim_on: str, seen: Column, rows: DataFrame) -> Dimension:
    """What ``lookup`` needs of ``dim`` to resolve the values ``seen`` in ``rows``: those it lacks, or all of it if they are many.

    The surrogate key of ``dim`` must be the hash of ``dim_on``.
    """
    values = rows.select(seen.alias(dim_on)).where(F.col(dim_on).isNotNull()).distinct().join(dim.select(dim_on), dim_on, "left_anti")
    return Unmatched(values) if values.count() <= BROADCAST_ROWS else dim


def lookup(df: DataFrame, dim: Dimension, on: str, dim_on: str, take: str, alias: str | None = None) -> DataFrame:
    """Left-join ``dim``'s column ``take`` onto ``df`` where ``df[on] = dim[dim_on]``; NULL on a miss.

    Only the two needed columns of the dimension enter the join. The dimension
    must be unique on ``dim_on``. Spark's adaptive execution turns the join into
    a broadcast when the measured dimension is small, and splits a skewed key
    of ``df`` (such as NULL or a hot product) across tasks otherwise. With an
    ``Unmatched`` in place of a large dimension, ``df`` is not shuffled.
    """
    if isinstance(dim, Unmatched):
        lacking = F.broadcast(dim.values.select(F.col(dim_on).alias("_lookup_key")))
        found = F.col(on).isNotNull() & F.col("_lookup_key").isNull()
        joined = df.join(lacking, df[on] == lacking["_lookup_key"], "left")
        return joined.withColumn(alias or take, F.when(found, surrogate_key(on))).drop("_lookup_key")
    right = dim.select(F.col(dim_on).alias("_lookup_key"), F.col(take).alias(alias or take))
    return df.join(right, df[on] == right["_lookup_key"], "left").drop("_lookup_key")


__all__ = [
    "Dimension", "Unmatched", "all_dimensions", "dim_addresses", "dim_date", "dim_event_type", "dim_order_status", "dim_products",
    "dim_promos", "dim_shipping_service", "dim_users", "lookup", "unmatched",
]
