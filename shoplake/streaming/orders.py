"""Current order state maintained from the stream of synced order rows (change data capture).

Per order the stored row is the one with the greatest load time seen so far,
deleted rows included, so a removed order is remembered with its load time and
an older row arriving later cannot bring it back. The table holds live orders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import is_live
from shoplake.plans.analytics import ORDER_STATE_COLUMNS
from shoplake.schemas import SYNCED
from shoplake.sources.storage import TableStore
from shoplake.streaming.sources import read_raw_stream, run_available
from shoplake.streaming.state import CountedRows, changes_of_latest

ORDER_STATE_DDL = (
    "order_id string, shipping_service string, shipping_cost decimal(12,2), address_id string, created_at timestamp, "
    "promo_id string, estimated_delivery_at timestamp, order_cost decimal(12,2), user_id string, "
    "order_total decimal(12,2), delivered_at timestamp, tracking_id string, status string, _fivetran_synced timestamp"
)


def merge_order_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the order rows landed in ``source`` into the current-state table; returns live orders."""
    state = CountedRows(store, "silver", "orders_current_state", ORDER_STATE_DDL)
    stream = read_raw_stream(spark, source, "raw_orders", max_files_per_trigger)
    live = F.when(is_live(), F.struct(*ORDER_STATE_COLUMNS))
    run_available(changes_of_latest(stream, "order_id", SYNCED, live).writeStream.outputMode("update").foreachBatch(state), checkpoint)
    return state.current().select(*ORDER_STATE_COLUMNS)
