"""A Spark session configured the way the warehouse jobs expect.

The jobs do not depend on the session time zone, but UTC keeps displayed
timestamps equal to the stored instants. Adaptive execution lets Spark turn a
join into a broadcast when the measured side is small, coalesce small shuffle
partitions and split skewed join partitions (NULL keys, a hot product).

On a cluster, set ``spark.sql.shuffle.partitions`` generously (a few times the
executor cores, or more for the largest fact) and let adaptive execution
coalesce toward the advisory partition size; ``spark.checkpoint.dir`` must name
a shared folder, since stored tables and checkpoints are written there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplake", conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
