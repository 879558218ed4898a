"""Approximate analytics against exact brute-force answers, and the data checks on made-up rows."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators.quality import (
    check_accepted_values,
    check_no_empty_strings,
    check_non_negative,
    check_relationships,
    check_unique,
)


def test_approximate_cart_users_stay_within_tolerance(spark, small_dir):
    approx = {r.product_sk: r.add_to_cart_users_approx for r in jobs.product_cart_users_approx(spark, small_dir).collect()}
    exact = {r.product_sk: r.add_to_cart_users for r in jobs.mart_product_conversion(spark, small_dir).collect()
             if r.product_sk is not None and r.add_to_cart_events > 0}
    assert set(approx) == set(exact)
    for key, count in exact.items():
        assert abs(approx[key] - count) <= 0.1 * max(count, 1)


def test_delivery_hour_quantiles_have_the_right_rank(spark, small_dir):
    state = jobs.orders_latest_state(spark, small_dir)
    got = {r.carrier_code: r for r in jobs.carrier_delivery_hours_quantiles(spark, small_dir).collect()}
    hours = (
        state.where((F.col("status") == "delivered") & F.col("created_at").isNotNull() & F.col("delivered_at").isNotNull())
        .select(F.coalesce(F.nullif(F.lower(F.trim("shipping_service")), F.lit("")), F.lit("unknown")).alias("c"),
                ((F.unix_micros("delivered_at") - F.unix_micros("created_at")) / 3.6e9).alias("h"))
        .collect()
    )
    by_carrier = {}
    for r in hours:
        by_carrier.setdefault(r.c, []).append(r.h)
    assert set(got) == set(by_carrier)
    for carrier, values in by_carrier.items():
        values = np.array(values)
        assert got[carrier].orders == len(values)
        for q, field in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            rank = np.mean(values <= getattr(got[carrier], field))
            assert abs(rank - q) <= 0.01 + 1.0 / len(values)


def test_checks_find_planted_faults_and_pass_clean_rows(spark):
    # Made-up rows: one clean and one dirty row per check.
    df = spark.createDataFrame(
        [("a", " ", Decimal("-1.00"), "ok"), ("a", "x", Decimal("0.00"), "Shipped "), (None, None, None, None)],
        "k string, s string, m decimal(12,2), status string")
    assert check_unique(df, "k").collect()[0].occurrences == 2
    assert check_no_empty_strings(df, "s").count() == 2
    assert check_non_negative(df, "m").count() == 1
    bad = {r.status for r in check_accepted_values(df, "status", ["ok"]).collect()}
    assert bad == {"Shipped "}
    parent = spark.createDataFrame([("a",)], "k string")
    assert check_relationships(df, "k", parent, "k").count() == 0
    assert check_relationships(df.withColumn("k", F.lit("z")), "k", parent, "k").count() == 3
