"""Latest row per key.

Implemented as a grouped ``max_by`` over a struct of the wanted columns rather
than a ``row_number`` window: the aggregate is combined map-side before the
shuffle, so a key that holds a large share of the rows is reduced in every
input task instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Repeated keys, as 8-byte hashes, that are sent to every executor; about 130 MB there.
REPEATED_KEYS = 2_000_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows tied on the key and ``order_col`` must be identical (the connector's
    promise), so which of them is kept does not matter. A NULL key is one group.
    Output columns: ``columns`` (default: all columns) in their original order.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else df.columns
    carried = [c for c in columns if c not in keys]
    if order_col not in carried and order_col not in keys:
        raise ValueError(f"{order_col} must be among the output columns")
    latest = (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*carried), F.col(order_col)).alias("_latest"))
        .select(*keys, *[F.col("_latest")[c].alias(c) for c in carried])
    )
    return latest.select(*columns)


def latest_of_few_repeated(df: DataFrame, key: str, order_col: str, columns: Sequence[str]) -> DataFrame:
    """``latest_per_key`` for a table in which few keys repeat: rows whose key comes once are not shuffled.

    Repeated keys are found by their hashes, in a job of its own. Keys that only share
    a hash are reduced as well, each by itself. Where many keys repeat, all rows are shuffled.
    """
    rows = df.select(*columns)
    hashed = F.xxhash64(key)
    repeated = df.groupBy(hashed.alias("_repeated")).count().where("count > 1").select("_repeated")
    if repeated.count() > REPEATED_KEYS:
        return latest_per_key(df, [key], order_col, columns)
    repeats = lambda how: rows.join(F.broadcast(repeated), hashed == F.col("_repeated"), how)
    return repeats("left_anti").unionByName(latest_per_key(repeats("left_semi"), [key], order_col, columns))
