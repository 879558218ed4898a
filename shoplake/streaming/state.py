"""Streams of re-synced rows, followed by what each micro-batch changes.

A source sends a row again whenever it changes, in any order and with copies.
``changes_of_latest`` keeps the versions of every key in the stream's own state
and emits only differences: a row that now counts (+1) and the one it replaces
(-1). ``CountedRows`` adds these up in a stored table. Both cost what the
micro-batch costs, however large the state and the table have grown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.sources.storage import TableStore

BEFORE_ALL = -(1 << 63)


def changes_of_latest(stream: DataFrame, key: str, order_col: str, content: Column) -> DataFrame:
    """How the latest rows per ``key`` change: (content, change), with change +1 or -1; for a sink in update mode.

    The latest row has the greatest ``order_col``, NULL lowest; of rows that tie, one
    is chosen whatever their order. ``content`` is a struct of what matters about a
    row, NULL for a row that counts nowhere. A row whose newer version has the same
    content changes nothing.
    """
    # The time is the same for all rows of a micro-batch, so it tells them from those that came before.
    versions = stream.select(F.col(key).alias("key"), F.struct(
        F.current_timestamp().alias("arrived"), F.coalesce(F.unix_micros(order_col), F.lit(BEFORE_ALL)).alias("loaded"), content.alias("content")).alias("version"))
    latest = lambda rows: F.array_max(F.transform(rows, lambda v: F.struct(v["loaded"].alias("loaded"), v["content"].alias("content"))))
    held = versions.groupBy("key").agg(F.collect_set("version").alias("versions")).select(
        latest("versions").alias("now"), latest(F.filter("versions", lambda v: v["arrived"] != F.current_timestamp())).alias("before"))
    changed = held.where(~F.col("now.content").eqNullSafe(F.col("before.content"))).select(F.explode(F.array(
        F.struct(F.col("before.content").alias("content"), F.lit(-1).cast("long").alias("change")),
        F.struct(F.col("now.content").alias("content"), F.lit(1).cast("long").alias("change")))).alias("row"))
    return changed.select("row.*").where("content is not null")


class CountedRows:
    """A ``foreachBatch`` sink that stores how often each distinct row counts.

    The micro-batch id is published together with its changes, so a batch that is
    replayed after a stop is skipped.
    """

    def __init__(self, store: TableStore, layer: str, table: str, ddl: str):
        self.store, self.layer, self.table, self.ddl = store, layer, table, ddl

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        entry = self.store.version(self.layer, self.table)
        if entry is None or entry["meta"]["batch_id"] < batch_id:
            self.store.add_counts(self.layer, self.table, self._rows(batch), "change", {"batch_id": batch_id})

    def _rows(self, changes: DataFrame) -> DataFrame:
        """Changes with their content as the table's columns."""
        return changes.select(F.col("content").cast(StructType.fromDDL(self.ddl)).alias("content"), "change").select("content.*", "change")

    def current(self) -> DataFrame:
        """The distinct rows that count now, with their number of ``copies``."""
        changes = self.store.read(self.layer, self.table)
        if changes is None:
            changes = self.store.spark.createDataFrame([], f"{self.ddl}, change long")
        columns = [c for c in changes.columns if c != "change"]
        return changes.groupBy(*columns).agg(F.sum("change").alias("copies")).where("copies > 0")
