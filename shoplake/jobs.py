"""Ready-to-run jobs: each takes a Spark session and the folder holding the raw
tables (``<raw_dir>/<table>.parquet``) and returns one result DataFrame.

Jobs that only read compose the plans lazily, so Catalyst sees one plan per
result and prunes and pushes down into the raw scans. Jobs that store tables
(appended staging tables, dimensions, allocated lines, facts, marts, histories,
the warehouse refresh, the streams) write under the folder the session names in
``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import analytics, checks, dimensions, facts, histories, marts, order_analysis, order_lines, sales_analysis, staging
from shoplake.lazy import LazyTables
from shoplake.plans.refresh import build_table
from shoplake.sources.raw import load_raw_tables
from shoplake.sources.storage import TableStore, new_run_root

DEFAULT_AS_OF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


class Warehouse:
    """Lazy DataFrames of every warehouse table over one set of raw tables (a first run)."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.raw = raw
        self.as_of = as_of

    @cached_property
    def stg(self) -> dict[str, DataFrame]:
        return staging.all_staging(self.raw, self.as_of)

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        return dimensions.all_dimensions(self.spark, self.stg)

    @cached_property
    def headers(self) -> DataFrame:
        return order_lines.latest_headers(self.stg["stg_orders"])

    @cached_property
    def allocated(self) -> DataFrame:
        lines = order_lines.latest_lines(self.stg["stg_order_items"])
        headers = order_lines.latest_headers(self.stg["stg_orders"], order_lines.AMOUNT_COLUMNS)
        return order_lines.allocate_lines(lines, headers, self.dims["dim_promos"])

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self.resolve_lines(self.allocated)

    def resolve_lines(self, allocated: DataFrame) -> DataFrame:
        """The line fact's rows for some of the allocated lines."""
        return facts.fact_order_items(allocated, order_lines.latest_headers(self.stg["stg_orders"], facts.HEADER_COLUMNS), self.line_dims)

    @cached_property
    def line_dims(self) -> dict[str, dimensions.Dimension]:
        """The dimensions of the line fact; of the large ones, only the values are sent along that orders or lines name and they lack."""
        keys = {"dim_users": ("user_id", "stg_orders"), "dim_addresses": ("address_id", "stg_orders"), "dim_products": ("product_id", "stg_order_items")}
        large = {t: dimensions.unmatched(self.dims[t], on, F.col(on), self.stg[rows]) for t, (on, rows) in keys.items()}
        return large | {t: self.dims[t] for t in ("dim_promos", "dim_order_status", "dim_shipping_service")}

    @cached_property
    def fact_events(self) -> DataFrame:
        return facts.fact_events(facts.latest_events(self.stg["stg_events"]), self.event_dims)

    @cached_property
    def event_dims(self) -> dict[str, dimensions.Dimension]:
        """The dimensions of the event fact, of which only the values are sent along that events name and they lack."""
        keys = {"dim_users": ("user_id", "user_id"), "dim_products": ("product_id", "product_id"), "dim_event_type": ("event_type_code", "event_type")}
        return {t: dimensions.unmatched(self.dims[t], dim_on, F.col(on), self.stg["stg_events"]) for t, (dim_on, on) in keys.items()}

    @classmethod
    def from_dir(cls, spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> "Warehouse":
        return cls(spark, load_raw_tables(spark, raw_dir), as_of)

    def mart_product_conversion(self) -> DataFrame:
        return marts.mart_product_conversion(self.fact_events, self.fact_order_items, self.dims["dim_products"])

    def mart_shipping_performance(self) -> DataFrame:
        return marts.mart_shipping_performance(self.fact_order_items, self.dims["dim_shipping_service"])

    def tables(self) -> dict[str, DataFrame]:
        """Every built table by name (histories excluded), each built on first use."""
        t = LazyTables()
        for name in self.stg:
            t.define(name, lambda name=name: self.stg[name])
        t.define("int_order_items_promos", lambda: self.allocated)
        for name in self.dims:
            t.define(name, lambda name=name: self.dims[name])
        t.define("fact_order_items", lambda: self.fact_order_items)
        t.define("fact_events", lambda: self.fact_events)
        t.define("mart_product_conversion", self.mart_product_conversion)
        t.define("mart_shipping_performance", self.mart_shipping_performance)
        return t


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, raw_dir)


def _stored(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Store a table, with the stored tables it is built from, in a fresh folder under the work root; returns its rows."""
    store = TableStore(spark, new_run_root(spark, table), "dev")
    return build_table(load_raw_tables(spark, raw_dir), store, DEFAULT_AS_OF, table)


# -- staging ------------------------------------------------------------------

def stg_addresses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_addresses"]


def stg_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_country"]


def stg_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_state"]


def stg_zipcode(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_zipcode"]


def stg_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_users"]


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_products"]


def stg_promos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_promos"]


def stg_promo_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_promo_status"]


def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "stg_orders")


def stg_order_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_order_status"]


def stg_shipping_service(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_shipping_service"]


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "stg_order_items")


def stg_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "stg_events")


def stg_event_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg["stg_event_type"]


# -- dimensions -----------------------------------------------------------------

def dim_addresses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "dim_addresses")


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dims["dim_date"]


def dim_event_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "dim_event_type")


def dim_order_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "dim_order_status")


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "dim_products")


def dim_promos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "dim_promos")


def dim_shipping_service(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "dim_shipping_service")


def dim_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "dim_users")


# -- allocated lines, facts, marts -----------------------------------------------

def int_order_items_promos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "int_order_items_promos")


def fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "fact_order_items")


def fact_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "fact_events")


def mart_product_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "mart_product_conversion")


def mart_shipping_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "mart_shipping_performance")


def top_products_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.top_products_by_revenue(mart_product_conversion(spark, raw_dir))


def order_items_price_at_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines with their product's list price when the order was placed and now."""
    wh = _wh(spark, raw_dir)
    lines = order_lines.latest_lines(wh.stg["stg_order_items"])
    return order_analysis.order_items_price_at_order(lines, wh.headers, histories.product_price_history(wh.raw["raw_products"]))


def mart_promo_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "mart_promo_performance")


def mart_web_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "mart_web_sessions")


def mart_user_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "mart_user_value")


def mart_stockout_demand(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "mart_stockout_demand")


def sales_to_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue with running totals, from the stored order line fact."""
    return sales_analysis.sales_to_date(fact_order_items(spark, raw_dir), dim_date(spark, raw_dir))


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten most frequent companions of each product, from the stored order line fact."""
    return sales_analysis.products_bought_together(fact_order_items(spark, raw_dir), _wh(spark, raw_dir).dims["dim_products"])


def user_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeat orders by month of first order, from the stored order line fact."""
    return order_analysis.user_cohort_retention(fact_order_items(spark, raw_dir))


def allocation_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_lines.allocation_drift(_wh(spark, raw_dir).allocated)


# -- order state and approximate analytics ---------------------------------------

def orders_latest_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.orders_latest_state(load_raw_tables(spark, raw_dir, ["raw_orders"])["raw_orders"])


def carrier_delivery_hours_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.carrier_delivery_hours_quantiles(orders_latest_state(spark, raw_dir))


def product_cart_users_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.product_cart_users_approx(fact_events(spark, raw_dir))


# -- checks ----------------------------------------------------------------------

def check_not_null_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_not_null_sources(load_raw_tables(spark, raw_dir))


def check_no_empty_strings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_no_empty_strings(load_raw_tables(spark, raw_dir))


def check_non_negative(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_non_negative(load_raw_tables(spark, raw_dir))


def check_unique_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_unique_keys(load_raw_tables(spark, raw_dir))


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return checks.check_accepted_values_report(
        {"raw_orders": wh.raw["raw_orders"], "stg_events": wh.stg["stg_events"], "stg_products": wh.stg["stg_products"]})


def check_line_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.operators.quality import check_line_amounts as line_amounts
    return line_amounts(_wh(spark, raw_dir).allocated)


def check_temporal_coherence(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.operators.quality import check_temporal_coherence as temporal
    return temporal(_wh(spark, raw_dir).stg["stg_orders"])


def check_surrogate_key_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = load_raw_tables(spark, raw_dir, ["raw_addresses", "raw_order_items"])
    return checks.check_surrogate_key_collisions(raw["raw_addresses"], raw["raw_order_items"])


def source_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.source_freshness(load_raw_tables(spark, raw_dir), DEFAULT_AS_OF)


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orphan counts of the declared relationships over the tables a first run stores.

    The checks read stored tables rather than recomputing the facts for each
    of the 28 anti-joins.
    """
    from shoplake.plans.refresh import stored_tables
    _, store, _ = _refreshed(spark, raw_dir, "relationships")
    return checks.check_relationships_report(stored_tables(store))


# -- stored warehouse ------------------------------------------------------------

def _refreshed(spark: SparkSession, raw_dir: str, label: str):
    from shoplake.plans.refresh import refresh_into
    from shoplake.sources.storage import new_run_root
    raw = load_raw_tables(spark, raw_dir)
    store, summary = refresh_into(spark, raw, new_run_root(spark, label), "dev", DEFAULT_AS_OF)
    return raw, store, summary


def warehouse_full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A first run into a fresh folder under the work root; one row per written table."""
    return _refreshed(spark, raw_dir, "full-refresh")[2]


def load_high_water_marks(spark: SparkSession, raw_dir: str) -> DataFrame:
    from shoplake.plans.refresh import load_high_water_marks as marks
    return marks(_refreshed(spark, raw_dir, "high-water-marks")[1])


def check_failing_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw rows behind every failed row check."""
    return checks.failing_rows(load_raw_tables(spark, raw_dir))


def check_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every declared check over the raw tables and the tables a first run stores."""
    from shoplake.plans.refresh import stored_tables
    raw, store, _ = _refreshed(spark, raw_dir, "check-suite")
    return checks.check_suite({**raw, **stored_tables(store)})


def check_suite_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the checks as a job that stores its report and may end as failed; summarise the stored report per table."""
    from shoplake.plans.refresh import stored_tables
    from shoplake.sources.storage import new_run_root
    raw, store, _ = _refreshed(spark, raw_dir, "check-suite-run")
    report_path = f"{new_run_root(spark, 'check-report')}/report"
    failed = False
    try:
        checks.run_check_suite({**raw, **stored_tables(store)}, report_path)
    except checks.ChecksFailed:
        failed = True
    return checks.check_run_summary(spark.read.parquet(report_path), failed)


def orders_by_calendar_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, units and revenue per calendar week, from the stored order line fact."""
    return marts.orders_by_calendar_week(fact_order_items(spark, raw_dir), dim_date(spark, raw_dir))


def product_price_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "product_price_history")


def promo_discount_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, raw_dir, "promo_discount_history")


def raw_source_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the raw tables with their declared schemas, publish them as bronze, profile them."""
    from shoplake.plans.bronze import publish_bronze, raw_table_profile
    from shoplake.sources.storage import TableStore, new_run_root
    store = TableStore(spark, new_run_root(spark, "bronze"), "dev")
    return raw_table_profile(publish_bronze(load_raw_tables(spark, raw_dir), store))
