"""Bronze layer: the raw tables read with their declared schemas and published unchanged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import is_live
from shoplake.schemas import RAW_KEYS, RAW_TABLES, SYNCED
from shoplake.sources.storage import TableStore

BRONZE = "bronze"


def publish_bronze(raw: dict[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    """Store each raw table under ``<root>/<env>/bronze/<table>`` and return the published tables."""
    for table in RAW_TABLES:
        store.overwrite(BRONZE, table, raw[table], load_col=SYNCED)
    return {t: store.read(BRONZE, t) for t in RAW_TABLES}


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, live rows, distinct non-NULL first keys and the latest load time."""
    frames = [
        tables[t].agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_live()).alias("live_rows"),
            F.count_distinct(RAW_KEYS[t][0]).alias("keys"),
            F.max(SYNCED).alias("max_synced"),
        ).select(F.lit(t).alias("table_name"), "rows", "live_rows", "keys", "max_synced")
        for t in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, frames)
