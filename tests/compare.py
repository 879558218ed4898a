"""Helpers that compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import math

import duckdb

from shoplake.schemas import RAW_TABLES


def canonical(value):
    """A comparable form: instants as epoch microseconds, exact decimals, doubles to 9 digits."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    return value


def canonical_rows(rows) -> list[tuple]:
    out = [tuple(canonical(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def duckdb_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def diff(spark_df, raw_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols, ref = duckdb_rows(raw_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs reference {cols}"
    got = canonical_rows(spark_df.collect())
    want = canonical_rows(ref)
    if got == want:
        return None
    got_set, want_set = set(got), set(want)
    extra = [r for r in got if r not in want_set][:limit]
    missing = [r for r in want if r not in got_set][:limit]
    return f"rows differ ({len(got)} vs {len(want)}); only in spark: {extra}; only in reference: {missing}"
