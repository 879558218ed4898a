"""Raw tables read as streams of Parquet files landed by the connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import raw_schema

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_raw_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``source`` with ``table``'s declared schema.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for a new stream's state: one partition for each task that can run at once, kept on the executors' disks.

    Each partition writes files of its own in every micro-batch, however few rows it
    gets, so the many partitions that suit a batch job make a stream slow. A session
    that asks for fewer partitions or names a state store keeps its own choice.
    """
    partitions = min(int(spark.conf.get(PARTITIONS)), max(1, spark.sparkContext.defaultParallelism))
    return {PARTITIONS: str(partitions)} | ({} if spark.conf.get(STATE_STORE, None) else ROCKSDB)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now in one or more micro-batches, then stop.

    Progress is kept in ``checkpoint``: running again with the same checkpoint
    continues after the last committed micro-batch, with the state settings it began with.
    """
    spark = SparkSession.active()
    settings = state_settings(spark)
    before = {name: spark.conf.get(name, None) for name in settings}
    try:  # a stream copies the session's settings when it starts
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
