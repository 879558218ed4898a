"""Silver layer: type-2 histories of product prices and promotion discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import is_live
from shoplake.operators.history import scd2_check, scd2_timestamp
from shoplake.plans.staging import NO_PROMO_DESC, NO_PROMO_ID, NO_PROMO_STATUS
from shoplake.schemas import SYNCED

PROMO_TRACKED = ["promo_desc", "promo_value", "promo_status"]


def product_price_history(raw_products: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Raw product rows, deleted ones included, versioned each time the load time advances."""
    return scd2_timestamp(history, raw_products, "product_id", SYNCED)


def promo_states(raw_promos: DataFrame) -> DataFrame:
    """The staged promotion state each raw row brings at its own load time.

    A live row brings its staged columns. A deleted row brings nothing, which
    leaves the key's open version as it is. The no-promotion member joins at
    the earliest load time of the rows given, stamped with that time.
    """
    live = raw_promos.where(is_live()).select(
        "promo_id",
        F.col("promo_id").alias("promo_desc"),
        F.col("discount").cast("decimal(12,2)").alias("promo_value"),
        F.col("status").alias("promo_status"),
        F.col(SYNCED).alias("date_load"),
        F.col(SYNCED).alias("state_time"),
    )
    first = raw_promos.agg(F.min(SYNCED).alias("state_time")).where(F.col("state_time").isNotNull())
    no_promo = first.select(
        F.lit(NO_PROMO_ID).alias("promo_id"),
        F.lit(NO_PROMO_DESC).alias("promo_desc"),
        F.lit(0).cast("decimal(12,2)").alias("promo_value"),
        F.lit(NO_PROMO_STATUS).alias("promo_status"),
        F.col("state_time").alias("date_load"),
        "state_time",
    )
    return live.unionByName(no_promo)


def promo_discount_history(raw_promos: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Promotion versions: a new one whenever description, value or status changes.

    ``raw_promos`` holds the raw rows loaded after everything ``history`` has
    applied (all rows on a first run).
    """
    return scd2_check(history, promo_states(raw_promos), "promo_id", PROMO_TRACKED, "state_time")
