"""Gold layer: the product conversion funnel and carrier performance marts.

Both aggregate before they join. The rankings sort the mart rows by range over all
tasks, so no step gathers a mart in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import days_between, on_time_flag, safe_ratio
from shoplake.operators.ranking import add_row_numbers

FUNNEL_TYPES = ("page_view", "add_to_cart")


def mart_product_conversion(fact_events_df: DataFrame, fact_order_items_df: DataFrame, dim_products_df: DataFrame) -> DataFrame:
    """Per product: views, cart adds, cart users, purchases, conversion rates and three rankings.

    Only events typed exactly 'page_view' or 'add_to_cart' with a resolved
    product count. Purchases group every fact line by product key, NULL as one
    group; that NULL group appears once with all measures 0, because its lines
    belong to no product. Each fact is read once.
    """
    events = (
        fact_events_df.where(F.col("product_sk").isNotNull() & F.col("event_type").isin(*FUNNEL_TYPES))
        .groupBy("product_sk")
        .agg(
            F.count_if(F.col("event_type") == "page_view").alias("page_view_events"),
            F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_cart_events"),
            F.count_distinct(F.when(F.col("event_type") == "add_to_cart", F.col("user_sk"))).alias("add_to_cart_users"),
        )
    )
    purchases = fact_order_items_df.groupBy("product_sk").agg(
        F.count_distinct("order_id").alias("purchase_orders"),
        F.sum("quantity").alias("purchase_quantity"),
        F.sum("order_total_line").alias("purchase_revenue"),
    )
    products = dim_products_df.select(F.col("product_sk").alias("_psk"), "product_id", "product_name")
    measure = lambda name, kind: F.coalesce(F.when(F.col("product_sk").isNotNull(), F.col(name)), F.lit(0)).cast(kind).alias(name)
    base = (
        events.join(purchases, "product_sk", "full_outer")
        .join(products, F.col("product_sk") == F.col("_psk"), "left")
        .select(
            "product_sk", "product_id", "product_name",
            *[measure(name, "bigint") for name in ("page_view_events", "add_to_cart_events", "add_to_cart_users", "purchase_orders", "purchase_quantity")],
            measure("purchase_revenue", "decimal(26,4)"),
        )
        .withColumn("view_to_add_to_cart_rate", safe_ratio("add_to_cart_events", "page_view_events"))
        .withColumn("add_to_cart_to_purchase_rate", safe_ratio("purchase_orders", "add_to_cart_events"))
    )
    tiebreak = F.col("product_id").asc_nulls_last()
    ranked = add_row_numbers(base, {
        "rank_by_quantity": [F.col("purchase_quantity").desc(), tiebreak],
        "rank_by_revenue": [F.col("purchase_revenue").desc(), tiebreak],
        "rank_by_view_to_cart_rate": [F.col("view_to_add_to_cart_rate").desc_nulls_last(), tiebreak],
    })
    return ranked.select(
        "product_sk", "product_id", "product_name", "page_view_events", "add_to_cart_events", "add_to_cart_users",
        "purchase_orders", "purchase_quantity", "purchase_revenue", "view_to_add_to_cart_rate",
        "add_to_cart_to_purchase_rate", "rank_by_quantity", "rank_by_revenue", "rank_by_view_to_cart_rate",
    )


def top_products_by_revenue(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products by allocated revenue, read from the mart's ranking."""
    return mart.where(F.col("rank_by_revenue") <= k).select(
        "rank_by_revenue", "product_sk", "product_id", "product_name", "purchase_revenue", "purchase_quantity",
    )


def order_rollup(fact_order_items_df: DataFrame) -> DataFrame:
    """Lines back to orders per carrier key: times, shipping, total, speed, punctuality and cost share."""
    orders = fact_order_items_df.groupBy("shipping_service_sk", "order_id").agg(
        F.min("order_created_at").alias("created"),
        F.max("estimated_delivery_at").alias("estimated"),
        F.max("delivered_at").alias("delivered"),
        F.max("shipping_cost_order").alias("shipping"),
        F.sum("order_total_line").alias("total"),
    )
    return orders.select(
        "shipping_service_sk", "order_id", "shipping", "total",
        days_between("created", "delivered").alias("days"),
        on_time_flag("delivered", "estimated").alias("on_time"),
        safe_ratio("shipping", "total").alias("pct"),
    )


def mart_shipping_performance(fact_order_items_df: DataFrame, dim_shipping_service_df: DataFrame) -> DataFrame:
    """Per carrier: orders, revenue, shipping cost, mean cost share, mean days to deliver, on-time rate, rank.

    Orders join the carrier dimension and group on its columns, so all orders
    with an unmatched carrier fall in one all-NULL row.
    """
    orders = order_rollup(fact_order_items_df)
    carriers = dim_shipping_service_df.select(F.col("shipping_service_sk").alias("_ssk"), "shipping_service_id",
                                              "shipping_service_name")
    joined = orders.join(carriers, F.col("shipping_service_sk") == F.col("_ssk"), "left")
    per_carrier = joined.groupBy(F.col("_ssk").alias("shipping_service_sk"), "shipping_service_id", "shipping_service_name").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total").alias("revenue_total"),
        F.sum("shipping").alias("shipping_cost_total"),
        F.avg("pct").alias("avg_shipping_cost_pct"),
        F.avg("days").cast("double").alias("avg_days_to_deliver"),
        F.avg("on_time").cast("double").alias("on_time_rate"),
    )
    ranked = add_row_numbers(
        per_carrier, {"rank_by_orders": [F.col("orders_count").desc(), F.col("shipping_service_id").asc_nulls_last()]})
    return ranked.select(
        "shipping_service_sk", "shipping_service_id", "shipping_service_name",
        F.col("orders_count").cast("bigint").alias("orders_count"),
        F.col("revenue_total").cast("decimal(36,4)").alias("revenue_total"),
        F.col("shipping_cost_total").cast("decimal(22,2)").alias("shipping_cost_total"),
        "avg_shipping_cost_pct", "avg_days_to_deliver", "on_time_rate", "rank_by_orders",
    )


def orders_by_calendar_week(fact_order_items: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, units and allocated revenue per week, once for Sunday-based and once for ISO weeks.

    Weeks come from the calendar dimension; lines without a date form one row per calendar.
    """
    weeks = dim_date.select("date_day", F.explode(F.array(
        F.struct(F.lit("sunday").alias("calendar"), F.col("week_start_date").alias("week_start"),
                 F.col("week_end_date").alias("week_end"), F.lit(None).cast("int").alias("iso_week")),
        F.struct(F.lit("iso").alias("calendar"), F.col("iso_week_start_date").alias("week_start"),
                 F.col("iso_week_end_date").alias("week_end"), F.col("iso_week_of_year").cast("int").alias("iso_week")),
    )).alias("week")).select("date_day", "week.*")
    lines = fact_order_items.select("order_date", "order_id", "quantity", "order_total_line")
    dated = lines.join(F.broadcast(weeks), F.col("order_date") == F.col("date_day"))  # two rows for each calendar day
    undated = lines.where(F.col("order_date").isNull()).select(
        "*", F.explode(F.array(F.lit("sunday"), F.lit("iso"))).alias("calendar"), F.lit(None).cast("date").alias("week_start"),
        F.lit(None).cast("date").alias("week_end"), F.lit(None).cast("int").alias("iso_week"))
    return dated.drop("date_day").unionByName(undated).groupBy("calendar", "week_start", "week_end", "iso_week").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("order_total_line").cast("decimal(26,4)").alias("revenue"))
