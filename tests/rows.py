"""Building small raw tables inside tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import RAW_TABLES, raw_schema

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An aware UTC instant from 'YYYY-MM-DD HH:MM'."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = raw_schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def tables(spark: SparkSession, rows: dict[str, list[dict]]) -> dict[str, DataFrame]:
    return {t: table(spark, t, rows.get(t, [])) for t in RAW_TABLES}
