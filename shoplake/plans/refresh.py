"""The warehouse refresh: one job that loads the silver and gold layers.

The same call does a first run and every later run. Each table is built after
the tables it reads, and each step decides from what is stored:

- appended staging tables (orders, order lines, events) add the raw rows loaded
  strictly after their stored high-water mark; with no mark (missing or empty
  table) they take every row;
- upserted tables (allocated lines and both facts) take staged rows above their
  own mark, keep the latest per key, replace stored rows of those keys and add
  the rest; the facts adopt the batch's columns;
- code tables, other staging tables, dimensions and marts are rebuilt in full;
- histories compare the newly loaded states with their open versions.

Every write is published atomically by the table store, so a stopped run leaves
each table either at its previous complete version or absent. Starting the run
again with the same arguments repeats nothing: appends find their rows already
below the mark, upserts and histories find no new batch, and rebuilt tables are
rewritten with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
import datetime as dt

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.incremental import incremental_filter
from shoplake.plans import dimensions, facts, histories, marts, order_analysis, order_lines, sales_analysis, staging
from shoplake.plans.bronze import BRONZE
from shoplake.schemas import RAW_TABLES, SYNCED
from shoplake.sources.storage import TableStore

SILVER, GOLD = "silver", "gold"

APPENDED = {
    "stg_orders": ("raw_orders", staging.stg_orders),
    "stg_order_items": ("raw_order_items", staging.stg_order_items),
    "stg_events": ("raw_events", staging.stg_events),
}

# Every table the refresh writes, in build order, with its layer.
TABLES: list[tuple[str, str]] = [
    ("stg_orders", SILVER), ("stg_order_items", SILVER), ("stg_events", SILVER),
    ("stg_addresses", SILVER), ("stg_country", SILVER), ("stg_state", SILVER), ("stg_zipcode", SILVER),
    ("stg_users", SILVER), ("stg_products", SILVER), ("stg_promos", SILVER), ("stg_promo_status", SILVER),
    ("stg_order_status", SILVER), ("stg_shipping_service", SILVER), ("stg_event_type", SILVER),
    ("dim_addresses", GOLD), ("dim_date", GOLD), ("dim_event_type", GOLD), ("dim_order_status", GOLD),
    ("dim_products", GOLD), ("dim_promos", GOLD), ("dim_shipping_service", GOLD), ("dim_users", GOLD),
    ("int_order_items_promos", SILVER),
    ("fact_order_items", GOLD), ("fact_events", GOLD),
    ("mart_product_conversion", GOLD), ("mart_shipping_performance", GOLD),
    ("product_price_history", SILVER), ("promo_discount_history", SILVER),
]
# Marts that a refresh leaves out; ``build_table`` builds them on demand.
ON_DEMAND: list[tuple[str, str]] = [
    ("mart_promo_performance", GOLD), ("mart_web_sessions", GOLD), ("mart_user_value", GOLD), ("mart_stockout_demand", GOLD)]
LAYER = dict(TABLES + ON_DEMAND)
# The stored tables that a table is built from; all others are built from the raw tables alone.
INPUTS = {
    "int_order_items_promos": ["stg_orders", "stg_order_items", "dim_promos"],
    "fact_order_items": ["int_order_items_promos", "dim_users", "dim_products", "dim_promos", "dim_order_status",
                         "dim_addresses", "dim_shipping_service"],
    "fact_events": ["stg_events", "dim_users", "dim_products", "dim_event_type"],
    "mart_product_conversion": ["fact_events", "fact_order_items", "dim_products"],
    "mart_shipping_performance": ["fact_order_items", "dim_shipping_service"],
    "mart_promo_performance": ["fact_order_items", "dim_promos", "promo_discount_history"],
    "mart_web_sessions": ["fact_events", "fact_order_items"],
    "mart_user_value": ["fact_order_items", "dim_users"],
    "mart_stockout_demand": ["fact_events", "product_price_history"],
}
INCREMENTAL_TABLES = [
    ("stg_events", SILVER), ("stg_orders", SILVER), ("stg_order_items", SILVER),
    ("int_order_items_promos", SILVER), ("fact_events", GOLD), ("fact_order_items", GOLD),
]


#: Tables written at the same time; each is a Spark job of its own, and small ones leave most executors idle.
TOGETHER = 4


def _together(steps: Iterable[Callable[[], None]]) -> None:
    """Run steps that need nothing of each other at the same time; when some fail, the others still end before the first error is raised."""
    in_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(TOGETHER) as pool:
        running = [pool.submit(in_session(step)) for step in steps]
    for step in running:
        step.result()


def _in_turn(steps: dict[str, Callable[[], None]]) -> None:
    """Run each table's step as soon as the tables among ``steps`` that it is built from are stored."""
    left = dict(steps)
    while left:
        ready = [table for table in left if not left.keys() & set(INPUTS.get(table, []))]
        _together([left.pop(table) for table in ready])


class _Run:
    def __init__(self, raw: dict[str, DataFrame], store: TableStore, as_of: dt.datetime,
                 before_publish: Callable[[str], None] | None):
        self.raw = raw
        self.store = store
        self.as_of = as_of
        self.before_publish = before_publish

    def read(self, table: str) -> DataFrame | None:
        return self.store.read(LAYER[table], table)

    def overwrite(self, table: str, df: DataFrame, load_col: str | None = "date_load", meta: dict | None = None) -> None:
        self.store.overwrite(LAYER[table], table, df, meta=meta, load_col=load_col, before_publish=self.before_publish)

    def overwrite_all(self, tables: dict[str, Callable[[], DataFrame]]) -> None:
        _together([lambda table=table, rows=rows: self.overwrite(table, rows()) for table, rows in tables.items()])

    # -- silver ----------------------------------------------------------------
    def append_staged(self, table: str) -> None:
        raw_name, build = APPENDED[table]
        mark = self.store.high_water_mark(SILVER, table)
        batch = build(incremental_filter(self.raw[raw_name], mark, SYNCED))
        self.store.append(SILVER, table, batch, before_publish=self.before_publish,
                          skip_empty=self.store.exists(SILVER, table))

    def rebuilt_staging(self) -> None:
        raw, as_of = self.raw, self.as_of
        self.overwrite_all({
            "stg_addresses": lambda: staging.stg_addresses(raw["raw_addresses"]),
            "stg_country": lambda: staging.stg_country(raw["raw_addresses"]),
            "stg_state": lambda: staging.stg_state(raw["raw_addresses"]),
            "stg_zipcode": lambda: staging.stg_zipcode(raw["raw_addresses"]),
            "stg_users": lambda: staging.stg_users(raw["raw_users"]),
            "stg_products": lambda: staging.stg_products(raw["raw_products"]),
            "stg_promos": lambda: staging.stg_promos(raw["raw_promos"], as_of),
            "stg_order_status": lambda: staging.stg_order_status(self.read("stg_orders")),
            "stg_shipping_service": lambda: staging.stg_shipping_service(raw["raw_orders"]),
            "stg_event_type": lambda: staging.stg_event_type(self.read("stg_events")),
        })
        self.overwrite("stg_promo_status", staging.stg_promo_status(self.read("stg_promos")))

    # -- gold dimensions ---------------------------------------------------------
    def dimensions(self) -> None:
        spark = self.store.spark
        stg = {t: self.read(t) for t, layer in TABLES if t.startswith("stg_")}
        built = dimensions.all_dimensions(spark, stg)
        _together([lambda table=table: self.overwrite(table, built[table], load_col=None) for table in built])

    def dims(self, rows: DataFrame, keys: dict[str, str]) -> dict[str, dimensions.Dimension]:
        """The stored dimensions, such that facts need no shuffle to look up their keys.

        Those that fit in every executor are sent there. Of larger ones, named in ``keys`` with
        their natural key, only the values in ``rows`` that they lack are sent.
        """
        dims = {t: self.read(t) for t, _ in TABLES if t.startswith("dim_")}
        for t, dim in dims.items():
            if dim is not None and self.store.rows(GOLD, t) <= dimensions.BROADCAST_ROWS:
                dims[t] = F.broadcast(dim)
            elif dim is not None and t in keys:
                dims[t] = dimensions.unmatched(dim, keys[t], F.col(keys[t]), rows)
        return dims

    # -- upserted tables ---------------------------------------------------------
    def _upsert(self, table: str, batch_source: DataFrame, make_batch: Callable[[DataFrame], DataFrame],
                key: str, sync_schema: bool) -> None:
        """Add a batch by key; stored rows are not rewritten until several batches are folded in together."""
        if self.store.exists(LAYER[table], table) and batch_source.isEmpty():
            return
        self.store.upsert(LAYER[table], table, make_batch(batch_source), [key], sync_schema=sync_schema, before_publish=self.before_publish)

    def allocated_lines(self) -> None:
        mark = self.store.high_water_mark(SILVER, "int_order_items_promos")
        staged_lines = self.read("stg_order_items")
        new_lines = order_lines.latest_lines(self.store.read_since(SILVER, "stg_order_items", mark))

        def allocate(batch: DataFrame) -> DataFrame:
            if mark is None:  # the batch has every line of every order
                return order_lines.allocate_lines(batch, order_lines.latest_headers(self.read("stg_orders"), order_lines.AMOUNT_COLUMNS), self.read("dim_promos"))
            orders = batch.select("order_id").distinct()
            all_lines_of_orders = order_lines.latest_lines(staged_lines.join(orders, "order_id", "left_semi"))
            headers = order_lines.latest_headers(self.read("stg_orders").join(orders, "order_id", "left_semi"), order_lines.AMOUNT_COLUMNS)
            return order_lines.allocate_lines(batch, headers, self.read("dim_promos"),
                                              order_lines.order_quantities(all_lines_of_orders))

        self._upsert("int_order_items_promos", new_lines, allocate, "order_items_id", sync_schema=False)

    def line_fact(self) -> None:
        mark = self.store.high_water_mark(GOLD, "fact_order_items")
        new_lines = self.store.read_since(SILVER, "int_order_items_promos", mark)

        def resolve_lines(batch: DataFrame) -> DataFrame:
            staged = self.read("stg_orders")
            dims = self.dims(staged, {"dim_users": "user_id", "dim_addresses": "address_id"})
            if mark is not None:
                staged = staged.join(batch.select("order_id").distinct(), "order_id", "left_semi")
            return facts.fact_order_items(batch, order_lines.latest_headers(staged, facts.HEADER_COLUMNS), dims)

        self._upsert("fact_order_items", new_lines, resolve_lines, "order_items_id", sync_schema=True)

    def event_fact(self) -> None:
        mark = self.store.high_water_mark(GOLD, "fact_events")
        staged = self.store.read_since(SILVER, "stg_events", mark)
        self._upsert("fact_events", staged, lambda batch: facts.fact_events(
            facts.latest_events(batch), self.dims(batch, {"dim_users": "user_id", "dim_products": "product_id"})), "event_id", sync_schema=True)

    def conversion_mart(self) -> None:
        mart = marts.mart_product_conversion(self.read("fact_events"), self.read("fact_order_items"), self.read("dim_products"))
        self.overwrite("mart_product_conversion", mart, load_col=None)

    def shipping_mart(self) -> None:
        mart = marts.mart_shipping_performance(self.read("fact_order_items"), self.read("dim_shipping_service"))
        self.overwrite("mart_shipping_performance", mart, load_col=None)

    def promo_mart(self) -> None:
        mart = order_analysis.mart_promo_performance(self.read("fact_order_items"), self.read("dim_promos"), self.read("promo_discount_history"))
        self.overwrite("mart_promo_performance", mart, load_col=None)

    def session_mart(self) -> None:
        mart = order_analysis.mart_web_sessions(self.read("fact_events"), self.read("fact_order_items"))
        self.overwrite("mart_web_sessions", mart, load_col=None)

    def user_mart(self) -> None:
        mart = sales_analysis.mart_user_value(self.read("fact_order_items"), self.read("dim_users"))
        self.overwrite("mart_user_value", mart, load_col=None)

    def stockout_mart(self) -> None:
        mart = sales_analysis.mart_stockout_demand(self.read("fact_events"), self.read("product_price_history"))
        self.overwrite("mart_stockout_demand", mart, load_col=None)

    # -- histories ---------------------------------------------------------------
    def price_history(self) -> None:
        applied = self.store.high_water_mark(SILVER, "product_price_history")
        new_rows = incremental_filter(self.raw["raw_products"], applied, SYNCED)
        if applied is None or not new_rows.isEmpty():
            self.store.extend_history(SILVER, "product_price_history", lambda opened: histories.product_price_history(new_rows, opened),
                                      SYNCED, before_publish=self.before_publish)

    def discount_history(self) -> None:
        entry = self.store.version(SILVER, "promo_discount_history")
        applied = None if entry is None else entry["meta"].get("applied_through")
        new_rows = incremental_filter(self.raw["raw_promos"], applied, SYNCED)
        through = new_rows.agg(F.max(F.unix_micros(F.col(SYNCED)))).first()[0]
        if entry is None or through is not None:
            self.store.extend_history(SILVER, "promo_discount_history", lambda opened: histories.promo_discount_history(new_rows, opened),
                                      "date_load", {"applied_through": through if through is not None else applied}, self.before_publish)

    def derived(self) -> dict[str, Callable[[], None]]:
        """The step of each table that is built from stored tables or extends its own history, in build order."""
        return {
            "int_order_items_promos": self.allocated_lines, "fact_order_items": self.line_fact, "fact_events": self.event_fact,
            "mart_product_conversion": self.conversion_mart, "mart_shipping_performance": self.shipping_mart,
            "product_price_history": self.price_history, "promo_discount_history": self.discount_history,
            "mart_promo_performance": self.promo_mart, "mart_web_sessions": self.session_mart,
            "mart_user_value": self.user_mart, "mart_stockout_demand": self.stockout_mart,
        }


def warehouse_refresh(raw: dict[str, DataFrame], store: TableStore, as_of: dt.datetime,
                      before_publish: Callable[[str], None] | None = None) -> DataFrame:
    """Load every silver and gold table from the raw tables; returns (table_name, layer, rows).

    ``before_publish`` is called with each table's name after its rows are
    written and before they are published (a hook for monitoring or for
    stopping the run).
    """
    run = _Run(raw, store, as_of, before_publish)
    _together([lambda table=table: run.append_staged(table) for table in APPENDED])
    run.rebuilt_staging()
    run.dimensions()
    derived = run.derived()
    _in_turn({table: derived[table] for table, _ in TABLES if table in derived})
    return table_summary(store)


def refresh_environment(store: TableStore, as_of: dt.datetime) -> DataFrame:
    """Refresh the silver and gold layers of the store's environment from its own published bronze layer."""
    return warehouse_refresh({t: store.read(BRONZE, t) for t in RAW_TABLES}, store, as_of)


def build_table(raw: dict[str, DataFrame], store: TableStore, as_of: dt.datetime, table: str) -> DataFrame:
    """Store one table, and before it the stored tables it is built from, as a refresh does; returns its stored rows."""
    run = _Run(raw, store, as_of, None)
    needed = {table}
    while inputs := {name for t in needed for name in INPUTS.get(t, [])} - needed:
        needed |= inputs
    rebuilt = dimensions.all_dimensions(store.spark, staging.all_staging(raw, as_of))
    derived = run.derived()

    def step(name: str) -> Callable[[], None]:
        if name in APPENDED:
            return lambda: run.append_staged(name)
        return derived.get(name) or (lambda: run.overwrite(name, rebuilt[name], load_col=None))

    _in_turn({name: step(name) for name, _ in TABLES + ON_DEMAND if name in needed})
    return run.read(table)


def table_summary(store: TableStore, tables: list[tuple[str, str]] = TABLES) -> DataFrame:
    """(table_name, layer, rows) of the stored tables, from their version entries."""
    rows = [(t, layer, store.rows(layer, t)) for t, layer in tables]
    return store.spark.createDataFrame(rows, "table_name string, layer string, rows bigint")


def stored_tables(store: TableStore) -> dict[str, DataFrame]:
    """Every table the refresh writes, read back from the store."""
    return {t: store.read(layer, t) for t, layer in TABLES}


def load_high_water_marks(store: TableStore) -> DataFrame:
    """The stored greatest load time of each incremental table; NULL when it is empty."""
    rows = [(t, store.high_water_mark(layer, t)) for t, layer in INCREMENTAL_TABLES]
    return (
        store.spark.createDataFrame(rows, "table_name string, mark bigint")
        .select("table_name", F.timestamp_micros("mark").alias("high_water_mark"))
    )


def refresh_into(spark: SparkSession, raw: dict[str, DataFrame], root: str, env: str, as_of: dt.datetime,
                 before_publish: Callable[[str], None] | None = None) -> tuple[TableStore, DataFrame]:
    store = TableStore(spark, root, env)
    return store, warehouse_refresh(raw, store, as_of, before_publish)
