"""Orders seen in time: list prices and discounts as valid then, web sessions, and customers who return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.asof import join_as_of


def order_items_price_at_order(lines: DataFrame, headers: DataFrame, price_history: DataFrame) -> DataFrame:
    """Each order line with the list price of its product when the order was placed, and the price now.

    ``lines`` and ``headers`` hold the latest staged row per line and order.
    """
    created = headers.select(F.col("order_id").alias("_order_id"), "order_created_at")
    dated = lines.select("order_items_id", "order_id", "product_id", "quantity").join(created, F.col("order_id") == F.col("_order_id"), "left").drop("_order_id")
    priced = join_as_of(dated, price_history, "product_id", "order_created_at",
                        {"valid_from": "price_valid_from", "price": "price_at_order"}, {"price": "price_now"})
    return priced.withColumn("list_value", (F.col("price_at_order") * F.col("quantity")).cast("decimal(23,2)"))


def mart_promo_performance(fact_order_items: DataFrame, dim_promos: DataFrame, discount_history: DataFrame) -> DataFrame:
    """Per promotion: orders, users, revenue, and the discount as booked and as valid when each order was placed.

    Lines without a promotion key form one row. Lines are first reduced to orders, so
    each order's discount counts once.
    """
    orders = fact_order_items.groupBy("promo_sk", "order_id", "user_sk", "order_created_at").agg(
        F.sum("order_total_line").alias("revenue"), F.sum("promo_amount_line").alias("booked"))
    named = orders.join(dim_promos.select(F.col("promo_sk").alias("_sk"), "promo_id"), F.col("promo_sk") == F.col("_sk"), "left").drop("_sk")
    valued = join_as_of(named, discount_history, "promo_id", "order_created_at", {"promo_value": "value_then"})
    value = F.when(F.col("order_id").isNotNull(), F.coalesce("value_then", F.lit(0)))
    return valued.groupBy("promo_sk", "promo_id").agg(
        F.count("order_id").alias("orders"), F.count_distinct("user_sk").alias("users"),
        F.sum("revenue").cast("decimal(26,4)").alias("revenue"), F.sum("booked").cast("decimal(22,2)").alias("discount_booked"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(22,2)").alias("discount_at_order"))


def mart_web_sessions(fact_events: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Per web session: its span and activity, the products in its cart, which of them it bought, and its revenue.

    Cart and purchases meet per session and product, after the lines of the
    session's orders are summed, so that no line counts twice in a session.
    """
    events = fact_events.where(F.col("session_id").isNotNull())
    in_cart, checkout = F.col("event_type") == "add_to_cart", F.col("event_type") == "checkout"
    activity = events.groupBy("session_id").agg(
        F.min("event_created_at").alias("session_start"), F.max("event_created_at").alias("session_end"), F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "page_view").alias("page_views"), F.count_if(in_cart).alias("add_to_carts"))
    session_orders = events.where(checkout & F.col("order_id").isNotNull()).select("session_id", "order_id").distinct()
    lines = fact_order_items.select(F.col("order_id").alias("_order_id"), "product_sk", "order_total_line")
    bought = session_orders.join(lines, F.col("order_id") == F.col("_order_id"), "left").groupBy("session_id", "product_sk").agg(
        F.lit(False).alias("carted"), F.lit(True).alias("bought"), F.sum("order_total_line").alias("revenue"))
    carted = events.where(in_cart & F.col("product_sk").isNotNull()).select("session_id", "product_sk").distinct().select(
        "*", F.lit(True).alias("carted"), F.lit(False).alias("bought"), F.lit(None).cast(bought.schema["revenue"].dataType).alias("revenue"))
    products = carted.unionByName(bought).groupBy("session_id", "product_sk").agg(
        F.max("carted").alias("carted"), F.max("bought").alias("bought"), F.sum("revenue").alias("revenue"))
    carts = products.groupBy("session_id").agg(
        F.count_if("carted").alias("carted_products"), F.count_if(F.col("carted") & F.col("bought")).alias("bought_products"), F.sum("revenue").alias("revenue"))
    orders = session_orders.groupBy("session_id").agg(F.count("*").alias("orders"))
    none = F.lit(0).cast("bigint")
    return activity.join(carts, "session_id", "left").join(orders, "session_id", "left").select(
        "session_id", "session_start", "session_end", "events", "page_views", "add_to_carts", F.coalesce("carted_products", none).alias("carted_products"),
        F.coalesce("orders", none).alias("orders"), F.coalesce("bought_products", none).alias("bought_products"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(26,4)").alias("revenue"))


def user_cohort_retention(fact_order_items: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many users ordered, their orders and revenue, and the share of the cohort.

    An order has one user and one date, so orders can be counted per user and month
    and then added up; users are never collected.
    """
    months = fact_order_items.where(F.col("user_sk").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        "user_sk", F.trunc("order_date", "month").alias("month")
    ).agg(F.count_distinct("order_id").alias("orders"), F.sum("order_total_line").alias("revenue"))
    first = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_sk")))
    since = F.months_between("month", "cohort_month").cast("int")
    active = first.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("users"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(26,4)").alias("revenue"))
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("users"))).over(Window.partitionBy("cohort_month"))  # one row for each month
    return active.withColumn("cohort_users", cohort).select(
        "cohort_month", "months_since", "cohort_users", "users", "orders", "revenue", (F.col("users") / F.col("cohort_users")).cast("double").alias("retention"))
