"""Type-2 history (slowly changing dimensions) with half-open validity intervals.

Every version carries ``scd_id`` (MD5 of key, '-' and the version time in epoch
microseconds), ``scd_updated_at`` and ``valid_from`` (the version time) and
``valid_to`` (the next version's time, NULL while open). New source states are
compared with the open versions only; closed versions are never touched, and
keys missing from the source stay open.

Both strategies are computed in closed form with per-key windows, so applying
many source states at once (a replay from a change log) and applying one new
state give the same versions without a driver-side loop over states.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import surrogate_key

SCD_COLUMNS = ["scd_id", "scd_updated_at", "valid_from", "valid_to"]


def scd_id(key: str, version_time: str) -> Column:
    return surrogate_key(key, F.unix_micros(F.col(version_time)))


def _finish(history: DataFrame | None, new_versions: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Close each key's open version at its first new version and add the new versions."""
    columns = list(columns)
    if history is None:
        return new_versions.select(*columns, *SCD_COLUMNS)
    first_new = new_versions.groupBy(key).agg(F.min("valid_from").alias("_closes_at"))
    updated = (
        history.join(first_new, key, "left")
        .withColumn("valid_to", F.when(F.col("valid_to").isNull(), F.col("_closes_at")).otherwise(F.col("valid_to")))
        .select(*columns, *SCD_COLUMNS)
    )
    return updated.unionByName(new_versions.select(*columns, *SCD_COLUMNS))


def _versions(rows: DataFrame, key: str, version_time: str) -> DataFrame:
    """Give opening rows (one per key and time) their version columns; valid_to is the key's next version."""
    next_version = Window.partitionBy(key).orderBy(F.col(version_time))
    return (
        rows.withColumn("valid_from", F.col(version_time))
        .withColumn("scd_updated_at", F.col(version_time))
        .withColumn("valid_to", F.lead(version_time).over(next_version))
        .withColumn("scd_id", scd_id(key, version_time))
    )


def scd2_timestamp(history: DataFrame | None, src: DataFrame, key: str, updated_at: str) -> DataFrame:
    """Timestamp strategy: each source row whose update time is later than its key's
    open version opens a new version, whether or not a value changed.

    Rows equal in key and update time count once. Source rows at or before the
    open version's time are ignored. Output: the source columns, then the
    version columns.
    """
    columns = src.columns
    candidates = src.dropDuplicates([key, updated_at])
    if history is not None:
        open_from = history.where(F.col("valid_to").isNull()).select(key, F.col("valid_from").alias("_open_from"))
        candidates = (
            candidates.join(open_from, key, "left")
            .where(F.col("_open_from").isNull() | (F.col(updated_at) > F.col("_open_from")))
            .drop("_open_from")
        )
    return _finish(history, _versions(candidates, key, updated_at), key, columns)


def _differs(tracked: Sequence[str], prefix: str) -> Column:
    changes = [~F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in tracked]
    return reduce(lambda a, b: a | b, changes)


def scd2_check(history: DataFrame | None, states: DataFrame, key: str, tracked: Sequence[str], state_time: str) -> DataFrame:
    """Check strategy: a key opens a version when it first appears, and again whenever
    a tracked column differs (NULL-safe, exact) from its open version.

    ``states`` holds the source state of each key at each time it was seen
    (``state_time``), later than anything already applied to ``history``. A
    state equal to the open version in every tracked column changes nothing;
    untracked columns never trigger. Output: the source columns as opened
    (``state_time`` excluded), then the version columns.
    """
    tracked = list(tracked)
    columns = [c for c in states.columns if c != state_time]
    incoming = states.dropDuplicates([key, state_time]).select(*columns, F.col(state_time).alias("_t"),
                                                              F.lit(0).alias("_stored"))
    sequence = incoming
    if history is not None:
        open_versions = history.where(F.col("valid_to").isNull()).select(
            *columns, F.col("valid_from").alias("_t"), F.lit(1).alias("_stored"))
        sequence = incoming.unionByName(open_versions)
    in_order = Window.partitionBy(key).orderBy(F.col("_t"), F.col("_stored").desc())
    previous = [F.lag(c).over(in_order).alias(f"_prev_{c}") for c in tracked]
    first = F.lag("_t").over(in_order).isNull()
    flagged = sequence.select("*", *previous, first.alias("_first"))
    opening = flagged.where((F.col("_stored") == 0) & (F.col("_first") | _differs(tracked, "_prev_")))
    new_versions = _versions(opening.select(*columns, "_t"), key, "_t").drop("_t")
    return _finish(history, new_versions, key, columns)


def version_changes(before: DataFrame, after: DataFrame, key: str, name: str) -> DataFrame:
    """``after`` with a column saying what a run did to each version of ``before``: 'opened', 'closed' or 'untouched'."""
    old = before.select(F.col(key).alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").isNull().alias("_was_open"))
    change = (F.when(F.col("_was_open").isNull(), "opened")
              .when(F.col("_was_open") & F.col("valid_to").isNotNull(), "closed").otherwise("untouched"))
    same_version = (F.col(key) == F.col("_key")) & (F.col("valid_from") == F.col("_from"))
    return after.join(old, same_version, "left").select(*after.columns, change.alias(name))
