"""Type-2 histories: worked second runs, a brute-force replay, and interval properties."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from shoplake.operators.history import scd2_check, scd2_timestamp
from shoplake.plans.histories import promo_discount_history
from shoplake.sources.raw import load_raw_tables
from tests.rows import table, ts

T1, T2, T3 = ts("2024-01-01 00:00"), ts("2024-02-01 00:00"), ts("2024-03-01 00:00")


def _product(spark, rows):
    return table(spark, "raw_products", [{"product_id": p, "price": Decimal(price), "name": "n", "inventory": Decimal(1),
                                          "_fivetran_synced": t} for p, price, t in rows])


def test_timestamp_strategy_versions_every_later_sync(spark):
    first = scd2_timestamp(None, _product(spark, [("p1", "1.00", T1)]), "product_id", "_fivetran_synced")
    second = scd2_timestamp(first, _product(spark, [("p1", "1.00", T2)]), "product_id", "_fivetran_synced")
    got = sorted((r.valid_from, r.valid_to) for r in second.collect())
    assert [(a.replace(tzinfo=None), b and b.replace(tzinfo=None)) for a, b in got] == [
        (T1.replace(tzinfo=None), T2.replace(tzinfo=None)), (T2.replace(tzinfo=None), None)]
    same_time = scd2_timestamp(first, _product(spark, [("p1", "9.00", T1)]), "product_id", "_fivetran_synced")
    assert same_time.count() == 1


def _promo_states(spark, rows):
    return spark.createDataFrame(
        [(k, k, Decimal(v), s, t, t) for k, v, s, t in rows],
        "promo_id string, promo_desc string, promo_value decimal(12,2), promo_status string, date_load timestamp, "
        "state_time timestamp")


def test_check_strategy_ignores_untracked_and_closes_on_change(spark):
    tracked = ["promo_desc", "promo_value", "promo_status"]
    first = scd2_check(None, _promo_states(spark, [("SAVE", "5.00", "active", T1)]), "promo_id", tracked, "state_time")
    unchanged = scd2_check(first, _promo_states(spark, [("SAVE", "5.00", "active", T2)]), "promo_id", tracked,
                           "state_time")
    assert unchanged.count() == 1 and unchanged.first().valid_to is None
    changed = scd2_check(first, _promo_states(spark, [("SAVE", "5.00", None, T2)]), "promo_id", tracked, "state_time")
    rows = sorted(changed.collect(), key=lambda r: r.valid_from)
    assert len(rows) == 2 and rows[0].valid_to == rows[1].valid_from and rows[1].valid_to is None
    absent = scd2_check(first, _promo_states(spark, [("OTHER", "1.00", "active", T3)]), "promo_id", tracked,
                        "state_time")
    assert absent.where(F.col("promo_id") == "SAVE").first().valid_to is None


def _replay(raw: pd.DataFrame) -> set:
    """One run per distinct load time, comparing each run's live state with the open versions."""
    opened, history = {}, []
    for t in sorted(raw["_fivetran_synced"].unique()):
        seen = raw[raw["_fivetran_synced"] <= t].sort_values("_fivetran_synced").groupby("promo_id").tail(1)
        state = {r.promo_id: (r.promo_id, r.discount, r.status) for r in seen.itertuples()
                 if r._4 is None or pd.isna(r._4)}
        state["NO_PROMO"] = ("no promo", Decimal("0.00"), "inactive")
        for key, values in state.items():
            values = tuple(None if (v is None or (isinstance(v, float) and pd.isna(v))) else v for v in values)
            if key not in opened or opened[key][0] != values:
                if key in opened:
                    history.append((key, opened[key][1], t))
                opened[key] = (values, t)
    history += [(k, v[1], None) for k, v in opened.items()]
    return {(k, pd.Timestamp(a).value // 1000, None if b is None else pd.Timestamp(b).value // 1000)
            for k, a, b in history}


def test_promo_history_equals_replay(spark, odd_dir):
    raw = load_raw_tables(spark, odd_dir, ["raw_promos"])["raw_promos"]
    pdf = raw.select("promo_id", "discount", "status", "_fivetran_deleted", "_fivetran_synced").toPandas()
    pdf["_fivetran_deleted"] = pdf["_fivetran_deleted"].astype(object).where(pdf["_fivetran_deleted"].notna(), None)
    got = {(r.promo_id, r.vf, r.vt) for r in promo_discount_history(raw).select(
        "promo_id", F.unix_micros("valid_from").alias("vf"), F.unix_micros("valid_to").alias("vt")).collect()}
    assert got == _replay(pdf)


def test_histories_have_one_open_version_and_no_overlaps(spark, odd_dir):
    from shoplake.plans.histories import product_price_history
    raw = load_raw_tables(spark, odd_dir, ["raw_products"])["raw_products"]
    history = product_price_history(raw)
    open_per_key = history.where(F.col("valid_to").isNull()).groupBy("product_id").count()
    assert open_per_key.where(F.col("count") != 1).count() == 0
    assert open_per_key.count() == raw.select("product_id").distinct().count()
    assert history.where(F.col("valid_to") <= F.col("valid_from")).count() == 0
