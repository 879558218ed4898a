"""Streaming jobs over the raw web event stream.

- ``ingest_events`` stages every raw event row into an append-only Parquet
  table. The file sink commits each micro-batch in its own metadata log, so
  with the stream checkpoint a restart neither repeats nor skips a row, and no
  lateness bound drops old rows.
- ``event_type_hourly``, ``product_funnel`` and ``order_shipment`` count each event
  once, through its latest row. A micro-batch only adds what it changes, also where
  late rows fall into old hours or an event moves from one group to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import normalize_code, utc_hour_start
from shoplake.plans.staging import stg_events
from shoplake.schemas import SYNCED
from shoplake.sources.storage import TableStore
from shoplake.streaming.sources import read_raw_stream, run_available
from shoplake.streaming.state import CountedRows, changes_of_latest

STG_EVENTS_DDL = (
    "event_id string, user_id string, product_id string, order_id string, session_id string, "
    "event_created_at timestamp, event_date date, page_url string, event_type string, event_type_sk string, "
    "date_deleted boolean, date_load timestamp"
)


def ingest_events(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Stage the raw events landed in ``source`` and append them to ``table_path``."""
    staged = stg_events(read_raw_stream(spark, source, "raw_events", max_files_per_trigger))
    writer = staged.writeStream.format("parquet").option("path", table_path).outputMode("append")
    run_available(writer, checkpoint)


def read_staged_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of a streamed staged event table."""
    return spark.read.schema(STG_EVENTS_DDL).parquet(table_path)


def _count_events(spark: SparkSession, source: str, store: TableStore, checkpoint: str, table: str, content: Column, ddl: str,
                  max_files_per_trigger: int | None) -> DataFrame:
    """Distinct contents of the latest event rows, with the number of events that have each."""
    counted = CountedRows(store, "silver", table, ddl)
    stream = read_raw_stream(spark, source, "raw_events", max_files_per_trigger)
    run_available(changes_of_latest(stream, "event_id", SYNCED, content).writeStream.outputMode("update").foreachBatch(counted), checkpoint)
    return counted.current()


def _named_user(counts: Column | None = None) -> Column:
    """The user id where it names someone; with a condition, only where that holds."""
    named = F.col("user_id") != ""
    return F.when(named if counts is None else named & counts, F.col("user_id")).alias("user_id")


def event_type_hourly(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly events and distinct users per normalised event type, each event counted once."""
    content = F.when(F.col("created_at").isNotNull(), F.struct(
        utc_hour_start("created_at").alias("hour_start"), normalize_code("event_type").alias("event_type_code"), _named_user()))
    users = _count_events(spark, source, store, checkpoint, "event_users_by_hour", content,
                          "hour_start timestamp, event_type_code string, user_id string", max_files_per_trigger)
    # One row for each user of an hour and type, so counting rows counts users.
    return users.groupBy("hour_start", "event_type_code").agg(F.sum("copies").alias("events"), F.count("user_id").alias("users"))


def product_funnel(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-product view and cart counts and cart users, each event counted once."""
    in_cart = F.col("event_type") == "add_to_cart"
    content = F.when(F.col("product_id").isNotNull() & F.col("event_type").isin("page_view", "add_to_cart"),
                     F.struct("product_id", "event_type", _named_user(in_cart)))
    users = _count_events(spark, source, store, checkpoint, "event_users_by_product", content,
                          "product_id string, event_type string, user_id string", max_files_per_trigger)
    events = lambda kind: F.sum(F.when(F.col("event_type") == kind, F.col("copies")).otherwise(0)).alias(f"{kind}_events")
    return users.groupBy("product_id").agg(events("page_view"), events("add_to_cart"), F.count("user_id").alias("add_to_cart_users"))


def order_shipment(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Per order with a checkout or shipment event: both times, whether it still waits, and the hours between them.

    A shipment may arrive before its checkout, and a corrected event takes back what
    its earlier version said.
    """
    content = F.when(F.col("order_id").isNotNull() & F.col("event_type").isin("checkout", "package_shipped"),
                     F.struct("order_id", "event_type", "created_at"))
    steps = _count_events(spark, source, store, checkpoint, "order_steps", content,
                          "order_id string, event_type string, created_at timestamp", max_files_per_trigger)
    shipped = F.col("event_type") == "package_shipped"
    orders = steps.groupBy("order_id").agg(
        F.min(F.when(~shipped, F.col("created_at"))).alias("checkout_at"), F.min(F.when(shipped, F.col("created_at"))).alias("shipped_at"),
        F.when(F.max(shipped), "shipped").otherwise("waiting").alias("state"))
    hours = (F.unix_micros("shipped_at") - F.unix_micros("checkout_at")) / F.lit(3_600_000_000)
    return orders.withColumn("hours_to_ship", hours)
