"""Sales for planning and marketing: customer scores, demand while sold out, running totals, and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.asof import join_as_of
from shoplake.operators.ranking import global_row_number


def _score(buyers: DataFrame, n: int, value: str) -> Column:
    """1 to 5 by the share of buyers with a smaller value, NULL below all others.

    A fifth more buyers are smaller once the value exceeds the one at that place in the
    order, so four values decide every score. They come from a sort over all tasks.
    """
    places = [-(-n * fifth // 5) for fifth in range(1, 5)] if n else []
    ordered = global_row_number(buyers.select(value, "user_sk"), [F.col(value).asc_nulls_first(), F.col("user_sk")], "place", "long")
    at = {row.place: row[value] for row in ordered.where(F.col("place").isin(places)).collect()}
    above = [F.col(value).isNotNull() if at[p] is None else F.coalesce(F.col(value) > F.lit(at[p]), F.lit(False)) for p in places]
    return sum((over.cast("int") for over in above), F.lit(1))


def mart_user_value(fact_order_items: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Per user: orders, units, revenue and their span, with recency, frequency and monetary scores among all buyers.

    The sums per buyer are stored in the checkpoint folder, since the scores read them again.
    """
    buyers = fact_order_items.where(F.col("user_sk").isNotNull()).groupBy("user_sk").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("order_total_line"), F.lit(0)).cast("decimal(26,4)").alias("revenue")).checkpoint()
    n = buyers.count()
    scored = buyers.select(
        F.col("user_sk").alias("_sk"), "first_order", "last_order", "orders", "units", "revenue", _score(buyers, n, "last_order").alias("recency_score"),
        _score(buyers, n, "orders").alias("frequency_score"), _score(buyers, n, "revenue").alias("monetary_score"))
    none = F.lit(0)
    return dim_users.join(scored, F.col("user_sk") == F.col("_sk"), "left").select(
        "user_sk", "user_id", "first_order", "last_order", F.coalesce("orders", none).cast("bigint").alias("orders"),
        F.coalesce("units", none).cast("bigint").alias("units"), F.coalesce("revenue", none).cast("decimal(26,4)").alias("revenue"),
        "recency_score", "frequency_score", "monetary_score")


def mart_stockout_demand(fact_events: DataFrame, product_history: DataFrame) -> DataFrame:
    """Per product: page views and cart adds while it was in stock, sold out, or not known to be either."""
    events = fact_events.where(F.col("product_id").isNotNull() & F.col("event_type").isin("page_view", "add_to_cart")).select(
        "product_id", "event_type", "event_created_at")
    dated = join_as_of(events, product_history, "product_id", "event_created_at", {"valid_from": "known_since", "inventory": "stock"})
    state = F.when(F.col("known_since").isNull(), "unknown").when(F.col("stock") > 0, "in_stock").otherwise("sold_out")
    return dated.withColumn("state", state).groupBy("product_id").agg(*(
        F.count_if((F.col("event_type") == kind) & (F.col("state") == stock)).alias(f"{kind}s_{stock}")
        for kind in ("page_view", "add_to_cart") for stock in ("in_stock", "sold_out", "unknown")))


def sales_to_date(fact_order_items: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar day with running totals of its month, quarter and year, each beside the year before.

    Lines are summed per day first; everything after that works on calendar days only.
    """
    sold = fact_order_items.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("order_total_line").alias("revenue"))
    whole = Window.partitionBy(F.lit(0))  # calendar days only, a few thousand at most
    span = dim_date.join(sold, F.col("date_day") == F.col("order_date"), "left").select(
        "*", F.min("order_date").over(whole).alias("_first"), F.max("order_date").over(whole).alias("_last")).where("date_day between _first and _last")
    periods = ("month", "quarter", "year")
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(26,4)")
    to_date = lambda period: F.sum(revenue).over(Window.partitionBy(f"{period}_start_date").orderBy("date_day")).cast("decimal(36,4)")
    days = span.select("date_day", "prior_year_date_day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), revenue.alias("revenue"),
                       *(to_date(period).alias(f"{period}_to_date") for period in periods))
    before = days.select(F.col("date_day").alias("_day"), *(F.col(f"{period}_to_date").alias(f"{period}_last_year") for period in periods))
    return days.join(before, F.col("prior_year_date_day") == F.col("_day"), "left").drop("prior_year_date_day", "_day")


def products_bought_together(fact_order_items: DataFrame, dim_products: DataFrame, companions: int = 10) -> DataFrame:
    """Per product, the products most often in the same order, with confidence and lift.

    Lines without an order belong to no basket. Each pair is counted once, partly
    before the shuffle, and then read in both directions.
    """
    named = dim_products.select(F.col("product_sk").alias("_sk"), "product_id")
    baskets = fact_order_items.where("order_id is not null and product_sk is not null").select("order_id", "product_sk").distinct().join(
        named, F.col("product_sk") == F.col("_sk")).select("order_id", "product_id").checkpoint()
    total = baskets.select("order_id").distinct().count()
    other = baskets.select(F.col("order_id").alias("_order"), F.col("product_id").alias("companion_id"))
    pairs = baskets.join(other, (F.col("order_id") == F.col("_order")) & (F.col("product_id") < F.col("companion_id"))).groupBy(
        "product_id", "companion_id").agg(F.count("*").alias("orders_together"))
    both = pairs.select(F.explode(F.array(F.struct("product_id", "companion_id"), F.struct(
        F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))).alias("pair"), "orders_together").select("pair.*", "orders_together")
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    first = both.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= companions)
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    counted = first.join(sold.withColumnRenamed("n", "product_orders"), "product_id").join(
        sold.select(F.col("product_id").alias("companion_id"), F.col("n").alias("companion_orders")), "companion_id")
    return counted.select(
        "product_id", "companion_id", "rank_no", "orders_together", "product_orders", "companion_orders",
        (F.col("orders_together") / F.col("product_orders")).alias("confidence"),
        (F.col("orders_together").cast("double") * total / (F.col("product_orders").cast("double") * F.col("companion_orders"))).alias("lift"))
