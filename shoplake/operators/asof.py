"""As-of joins: each row with the version of its key that was valid at the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, valid: dict[str, str], current: dict[str, str] | None = None) -> DataFrame:
    """``rows`` with columns of the version valid at ``at``, and of the open version.

    ``versions`` is a type-2 history: per key, half-open intervals [valid_from,
    valid_to) that do not overlap, the open one without an end. ``valid`` and
    ``current`` map version columns to output names, taken from the version valid
    at the row's time and from the key's open version. Every row comes back once: the
    columns are NULL when no version was valid then, the key is unknown, or key or
    time is NULL (``current`` does not depend on the time).

    One equi-join on the key with the interval as a further condition does both, so
    that adaptive execution can split a key that holds a large part of the rows.
    """
    current = current or {}
    opened = versions.where(F.col("valid_to").isNull()).select(F.col(key).alias("_open_key"), *(F.col(c).alias(f"_now_{c}") for c in current))
    spans = versions.select(key, "valid_from", "valid_to", *(F.col(c).alias(f"_then_{c}") for c in valid))
    # A span before the first version completes the timeline; rows without a time fall in it too.
    before = versions.groupBy(key).agg(F.min("valid_from").alias("valid_to")).select(
        key, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to",
        *(F.lit(None).cast(versions.schema[c].dataType).alias(f"_then_{c}") for c in valid))
    timeline = spans.unionByName(before).join(opened, F.col(key) == F.col("_open_key"), "left").select(
        F.col(key).alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        *(F.col(f"_then_{c}") for c in valid), *(F.col(f"_now_{c}") for c in current))
    started = F.col("_from").isNull() | (F.col(at) >= F.col("_from"))
    ended = F.coalesce(F.col(at) >= F.col("_to"), F.lit(False))
    within = F.when(F.col(at).isNull(), F.col("_from").isNull()).otherwise(started & ~ended)
    # The hash adds nothing to the condition, but with it the timeline, already dealt out by key, is shuffled once more:
    # adaptive execution splits a hot key only where both sides come straight from a shuffle.
    same_key = (F.col(key) == F.col("_key")) & (F.xxhash64(key) == F.xxhash64("_key"))
    joined = rows.join(timeline, same_key & within, "left")
    return joined.select(
        *rows.columns, *(F.col(f"_then_{c}").alias(name) for c, name in valid.items()), *(F.col(f"_now_{c}").alias(name) for c, name in current.items()))
