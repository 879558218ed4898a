"""Column expressions shared by the staging, fact and mart plans.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Dates and hours are derived from epoch microseconds, which
makes them UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.schemas import DELETED

NULL_TOKEN = "_null_"
KEY_SEPARATOR = "-"
UNKNOWN = "unknown"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: Column | str, null_token: str = NULL_TOKEN) -> Column:
    """Deterministic, never-NULL key: lower-case hex MD5 of the parts joined by '-'.

    Each part is cast to text and a NULL becomes ``null_token``, so NULL and ''
    hash differently. Pass literals with ``F.lit``; a plain string is a column name.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit(null_token)) for p in parts]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *texts))


def normalize_code(c: Column | str) -> Column:
    """Lower-case and trim spaces; NULL or empty becomes 'unknown'."""
    return F.coalesce(F.nullif(F.lower(F.trim(_col(c))), F.lit("")), F.lit(UNKNOWN))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces at both ends; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def strip_house_number(c: Column | str) -> Column:
    """Remove every leading space, digit and hyphen; the rest is untouched."""
    return F.ltrim(_col(c), F.lit(" 0123456789-"))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def is_live(marker: Column | str = DELETED) -> Column:
    """A row is live only when its soft-delete marker is NULL (false is not live)."""
    return _col(marker).isNull()


def stock_flag(inventory: Column | str) -> Column:
    """'Yes' when inventory is above zero, otherwise 'No' (NULL included)."""
    return F.when(_col(inventory) > 0, F.lit("Yes")).otherwise(F.lit("No"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours from start to end as a double; negative when end is earlier."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / F.lit(3_600_000_000.0)


def days_between(start: Column | str, end: Column | str) -> Column:
    """UTC midnights crossed from start to end; may be negative, NULL if either is NULL."""
    return F.datediff(utc_date(end), utc_date(start))


def on_time_flag(actual: Column | str, promised: Column | str) -> Column:
    """1 when the actual instant is at or before the promised one, else 0; NULL if either is NULL."""
    return (_col(actual) <= _col(promised)).cast("int")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL for a zero or NULL divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_to(c: Column | str, scale: int, precision: int) -> Column:
    """Round half away from zero to ``scale`` places and type as decimal(precision, scale)."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")
