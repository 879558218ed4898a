"""Global row numbering without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the rows are range-partitioned and sorted on the ordering, and stored once
together with their partition and their position in it. Partition sizes and row
numbers both come from that stored copy, so they cannot disagree. The offset
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PLACE = "_rank_place"
_PARTITION = "_rank_partition"


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, kind: str = "int") -> DataFrame:
    """Add ``name``: positions 1..n in ``order``, without gaps, as type ``kind``.

    ``order`` must be a total order for a deterministic result (add a tiebreak).
    Tables of over two billion rows need ``kind`` "long".
    The sorted rows are written to the session's checkpoint folder.
    """
    # monotonically_increasing_id is (partition << 33) + position in partition.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(_PLACE, F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright(_PLACE, 33)
    sizes = placed.groupBy(partition.alias(_PARTITION)).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(_PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PARTITION, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col(_PLACE) - F.shiftleft(partition, 33)
    return (
        placed.join(F.broadcast(offsets), partition == F.col(_PARTITION))
        .withColumn(name, (F.col("_offset") + position + 1).cast(kind))
        .drop(_PLACE, _PARTITION, "_offset")
    )


def add_row_numbers(df: DataFrame, rankings: dict[str, Sequence[Column]]) -> DataFrame:
    """Add one gap-free 1..n column per entry of ``rankings`` (name -> total order)."""
    for name, order in rankings.items():
        df = global_row_number(df, order, name)
    return df
