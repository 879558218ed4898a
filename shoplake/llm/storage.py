"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def stored(table: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a table to the session's checkpoint folder as Parquet and read it back, with its lineage cut.

    Takes a fraction of a checkpoint's space, and later steps read only the columns they use.
    """
    spark = table.sparkSession
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    table.write.parquet(path, compression=compression)
    return spark.read.schema(table.schema).parquet(path)
