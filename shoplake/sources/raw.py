"""Reading the raw (bronze) tables with their declared schemas.

A raw table is read with an explicit schema. A missing column fails the read;
a stored column of another type is cast, and a value that cannot take the
declared type fails the job instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.lazy import LazyTables
from shoplake.schemas import RAW_TABLES, raw_schema


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` with their declared types."""
    declared = raw_schema(table)
    stored = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name.lower() not in stored]
    if missing:
        raise SchemaMismatch(f"{table} lacks declared columns {missing}")
    columns = []
    for field in declared.fields:
        have = stored[field.name.lower()]
        if have.dataType == field.dataType:
            columns.append(F.col(have.name).alias(field.name))
            continue
        cast = F.col(have.name).try_cast(field.dataType)
        failed = F.col(have.name).isNotNull() & cast.isNull()
        message = F.concat(F.lit(f"{table}.{field.name}: cannot read "), F.col(have.name).cast("string"),
                           F.lit(f" as {field.dataType.simpleString()}"))
        columns.append(F.when(failed, F.raise_error(message)).otherwise(cast).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table from a Parquet path and conform it to its declared schema."""
    return conform(spark.read.parquet(path), table)


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def load_raw_tables(spark: SparkSession, raw_dir: str, tables=RAW_TABLES) -> LazyTables:
    """The raw tables stored as ``<raw_dir>/<table>.parquet``, conformed; each is opened on first use."""
    loaded = LazyTables()
    for t in tables:
        loaded.define(t, lambda t=t: read_raw(spark, raw_path(raw_dir, t), t))
    return loaded
