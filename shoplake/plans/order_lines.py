"""Silver layer: order lines with their order's amounts allocated by units.

For each line (the latest staged row of its key) the order's shipping cost,
cost, total and promotion discount are split in proportion to units:
unit = amount / order quantity at 8 places, line = unit x quantity at 2 places,
both rounded half away from zero. The order quantity sums every line of the
order that is passed in ``all_lines`` (on incremental runs: all staged lines,
not only the new batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.allocation import discount_unit_amount, line_amount, unit_amount
from shoplake.operators.dedup import latest_of_few_repeated, latest_per_key

LINE_COLUMNS = ["order_items_id", "order_id", "product_id", "quantity", "date_load"]
HEADER_AMOUNTS = ["shipping_cost", "order_cost", "order_total"]
AMOUNT_COLUMNS = ["order_id", "promo_id", *HEADER_AMOUNTS, "date_load"]


def latest_lines(stg_order_items_df: DataFrame) -> DataFrame:
    """The latest staged row of each order line key."""
    return latest_of_few_repeated(stg_order_items_df, "order_items_id", "date_load", LINE_COLUMNS)


def latest_headers(stg_orders_df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest staged row of each order, with ``columns`` (default: all)."""
    return latest_per_key(stg_orders_df, ["order_id"], "date_load", columns)


def order_quantities(lines: DataFrame) -> DataFrame:
    """Units per order: the sum of line quantities, NULLs skipped (NULL if there are none)."""
    return lines.groupBy("order_id").agg(F.sum("quantity").alias("order_total_quantity"))


def allocate_lines(lines: DataFrame, headers: DataFrame, dim_promos_df: DataFrame,
                   quantities: DataFrame | None = None) -> DataFrame:
    """One row per line of ``lines`` with the four order amounts allocated.

    ``headers`` holds one row per order; ``quantities`` one row per order
    (computed from ``lines`` when not given). A line without a header gets
    NULL header amounts and a promotion discount of 0.
    """
    if quantities is None:
        quantities = order_quantities(lines)
    promo_values = dim_promos_df.select(F.col("promo_id").alias("_promo_id"), F.col("promo_value").alias("_promo_value"))
    order_amounts = (
        headers.select("order_id", "promo_id", *HEADER_AMOUNTS)
        .join(promo_values, F.col("promo_id") == F.col("_promo_id"), "left")
        .select("order_id", *HEADER_AMOUNTS,
                F.coalesce(F.col("_promo_value"), F.lit(0).cast("decimal(12,2)")).alias("promo_amount_order"))
    )
    joined = lines.join(quantities, "order_id", "left").join(order_amounts, "order_id", "left")
    n = F.col("order_total_quantity")
    q = F.col("quantity")
    allocated = [
        F.col("shipping_cost").cast("decimal(12,2)").alias("shipping_cost_order"),
        n.cast("bigint").alias("order_total_quantity"),
    ]
    for amount in HEADER_AMOUNTS:
        unit = unit_amount(F.col(amount), n)
        if amount != "shipping_cost":
            allocated.append(F.col(amount).cast("decimal(12,2)").alias(f"{amount}_order"))
        allocated.append(unit.alias(f"{amount}_unit"))
        allocated.append(line_amount(unit, q).alias(f"{amount}_line"))
    promo_order = F.coalesce(F.col("promo_amount_order"), F.lit(0)).cast("decimal(12,2)")
    promo_unit = discount_unit_amount(promo_order, n)
    allocated += [
        promo_order.alias("promo_amount_order"),
        promo_unit.alias("promo_amount_unit"),
        line_amount(promo_unit, q).alias("promo_amount_line"),
    ]
    return joined.select(*LINE_COLUMNS, *allocated)


def int_order_items_promos(stg_order_items_df: DataFrame, stg_orders_df: DataFrame, dim_promos_df: DataFrame) -> DataFrame:
    """Allocated lines over all staged lines and orders (a first run)."""
    lines = latest_lines(stg_order_items_df)
    return allocate_lines(lines, latest_headers(stg_orders_df), dim_promos_df)


def allocation_drift(allocated: DataFrame) -> DataFrame:
    """Per order, how far the rounded line allocations miss the header amounts.

    Orders whose quantity is NULL or 0 have nothing allocated and are left out.
    The drift is the sum of the lines minus the header, NULL without a header amount.
    """
    rows = allocated.where(F.col("order_total_quantity").isNotNull() & (F.col("order_total_quantity") != 0))
    aggs = [F.count(F.lit(1)).alias("lines")]
    for amount in HEADER_AMOUNTS:
        aggs.append(F.max(f"{amount}_order").alias(f"{amount}_order"))
        aggs.append(F.sum(F.when(F.col("quantity").isNotNull(), F.col(f"{amount}_line"))).alias(f"_{amount}_lines"))
    per_order = rows.groupBy("order_id").agg(*aggs)
    out = [F.col("order_id"), F.col("lines")]
    for amount in HEADER_AMOUNTS:
        header = F.col(f"{amount}_order")
        drift = F.when(header.isNotNull(), F.coalesce(F.col(f"_{amount}_lines"), F.lit(0)) - header)
        out += [header, drift.cast("decimal(23,2)").alias(f"{amount}_drift")]
    return per_order.select(*out)
