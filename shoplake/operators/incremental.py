"""Incremental loading: high-water marks, the strictly-newer filter, upserts and schema sync.

A stored table's high-water mark is its greatest load time. The next run takes
only source rows strictly newer than the mark; an empty or missing table has no
mark and starts as a first run. Upserts replace whole rows of matching keys,
insert new keys and never delete.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def high_water_mark(df: DataFrame | None, col: str = "date_load") -> int | None:
    """Greatest value of ``col`` in epoch microseconds; None for a missing or empty table."""
    if df is None:
        return None
    return df.agg(F.max(F.unix_micros(F.col(col)))).first()[0]


def incremental_filter(src: DataFrame, mark: int | None, src_col: str) -> DataFrame:
    """Rows strictly newer than ``mark`` (epoch microseconds); all rows when there is no mark.

    The mark folds into a timestamp literal, so the comparison reaches the
    Parquet scan as a pushed filter and row groups older than the mark are skipped.
    """
    if mark is None:
        return src
    return src.where(F.col(src_col) > F.timestamp_micros(F.lit(mark)))


def schema_sync(df: DataFrame, schema: StructType) -> DataFrame:
    """Reshape ``df`` to ``schema``: keep its columns in that order and type,
    add missing ones as NULL and drop the ones ``schema`` lacks."""
    present = {c.lower() for c in df.columns}
    return df.select(
        *[
            (F.col(f.name) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], sync_schema: bool = True) -> DataFrame:
    """Stored rows whose key the batch lacks, plus every batch row.

    With ``sync_schema`` the result adopts the batch's columns and types; stored
    rows get NULL in columns they did not have. Otherwise the stored columns are
    kept and the batch must supply them. A NULL key never matches.
    """
    keys = list(keys)
    if target is None:
        return batch
    kept = target.join(batch.select(*keys), keys, "left_anti")
    if sync_schema:
        return schema_sync(kept, batch.schema).unionByName(batch)
    return kept.unionByName(schema_sync(batch, target.schema))



def outdated_rows(stored: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose stored row differs from them in some column; NULL equals NULL.

    Keys that only one side has are left out. Both sides have the same columns.
    """
    keys = list(keys)
    old = stored.select(*(F.col(k).alias(f"_key_{k}") for k in keys), F.struct(*current.columns).alias("_stored"))
    same_key = reduce(lambda a, b: a & b, (F.col(k) == F.col(f"_key_{k}") for k in keys))
    return current.join(old, same_key).where(~F.struct(*current.columns).eqNullSafe(F.col("_stored"))).select(*current.columns)
