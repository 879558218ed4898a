"""Allocation of order-level amounts to order lines in proportion to units.

unit = amount / order quantity, rounded half away from zero to 8 places;
line = unit x line quantity, rounded the same way to the target scale.
Lines round independently, so they need not add up to the header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.columns import round_to

UNIT_PRECISION, UNIT_SCALE = 18, 8


def unit_amount(amount: Column, order_quantity: Column) -> Column:
    """amount / order quantity as decimal(18,8); NULL when either is NULL or the quantity is 0."""
    defined = amount.isNotNull() & order_quantity.isNotNull() & (order_quantity != 0)
    quotient = amount / order_quantity.cast("decimal(20,0)")
    return F.when(defined, round_to(quotient, UNIT_SCALE, UNIT_PRECISION))


def discount_unit_amount(amount: Column, order_quantity: Column) -> Column:
    """Like ``unit_amount`` but an undefined unit discount is 0, not NULL."""
    return F.coalesce(unit_amount(amount, order_quantity), F.lit(0).cast(f"decimal({UNIT_PRECISION},{UNIT_SCALE})"))


def line_amount(unit: Column, quantity: Column, scale: int = 2, precision: int = 12) -> Column:
    """unit x quantity rounded half away from zero; NULL if either is NULL.

    The quantity stays an int: a bigint factor would widen the product past 38
    digits and silently drop a decimal place.
    """
    return round_to(unit * quantity.cast("int"), scale, precision)
