"""Data checks. Each check returns its violations; no rows means a pass.

Row-level checks of one table (not NULL, no empty strings, non-negative) are
fused into one aggregation with one ``count_if`` per check, so a table is
scanned once however many of them it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(name)


# -- single checks, returning their violations ------------------------------

def not_null_violation(col: str) -> Column:
    return _c(col).isNull()


def empty_string_violation(col: str) -> Column:
    """NULL, empty, or only spaces once cast to text (other whitespace counts as text)."""
    return F.trim(F.coalesce(_c(col).cast("string"), F.lit(""))) == F.lit("")


def negative_violation(col: str) -> Column:
    """Strictly below zero; zero and NULL pass."""
    return F.coalesce(_c(col) < 0, F.lit(False))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(not_null_violation(col))


def check_no_empty_strings(df: DataFrame, col: str) -> DataFrame:
    return df.where(empty_string_violation(col))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    return df.where(negative_violation(col))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-NULL values with their row counts."""
    return (
        df.where(_c(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values`` with their row counts."""
    return (
        df.where(_c(col).isNotNull() & ~_c(col).isin(list(values))).groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL value equals no value of the parent column."""
    parents = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (
        child.where(_c(col).isNotNull())
        .join(parents, _c(col) == F.col("_parent_key"), "left_anti")
    )


LINE_AMOUNT_COLUMNS = (
    "shipping_cost_order", "shipping_cost_unit", "shipping_cost_line",
    "promo_amount_order", "promo_amount_unit", "promo_amount_line",
)


def check_line_amounts(allocated: DataFrame) -> DataFrame:
    """Allocated lines with any negative shipping or promotion amount (order, unit or line)."""
    negative = F.lit(False)
    for c in LINE_AMOUNT_COLUMNS:
        negative = negative | negative_violation(c)
    return allocated.where(negative).select(
        "order_items_id", "order_id", "shipping_cost_order", "order_total_quantity", "shipping_cost_unit",
        "shipping_cost_line", "promo_amount_order", "promo_amount_unit", "promo_amount_line",
    )


def check_temporal_coherence(stg_orders_df: DataFrame) -> DataFrame:
    """Staged orders whose estimated or actual delivery lies strictly before creation."""
    created = F.col("order_created_at")
    early = (
        (F.col("estimated_delivery_at").isNotNull() & (F.col("estimated_delivery_at") < created))
        | (F.col("delivered_at").isNotNull() & (F.col("delivered_at") < created))
    )
    return stg_orders_df.where(F.coalesce(early, F.lit(False))).select(
        "order_id", "order_created_at", "estimated_delivery_at", "delivered_at", "status")

