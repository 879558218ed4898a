"""Distributed row numbers equal a single-task window on a total order, and keep every row."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators.ranking import add_row_numbers, global_row_number


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    # Made-up metrics with many ties and some NULLs; the id breaks every tie.
    return [(i, rng.choice([None, 0, 1, 2, 3]), rng.choice([None, 0.5, 1.5])) for i in range(n)]


def test_distributed_row_number_equals_window(spark):
    df = spark.createDataFrame(_rows(5000, 7), "id int, metric int, rate double").repartition(16)
    order = [F.col("metric").desc(), F.col("rate").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.n for r in global_row_number(df, order, "n").collect()}
    want = {r.id: r.n for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("n")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 5001))


def test_many_rows_with_a_key_outside_the_ordering_keep_gapless_ranks(spark):
    n = 300_000
    df = spark.range(n).select(F.md5(F.col("id").cast("string")).alias("key"), (F.col("id") * 7919 % n).alias("score"),
                               F.col("id").alias("name"), F.repeat(F.lit("x"), 200).alias("padding"))
    ranked = add_row_numbers(df.repartition(12), {"by_score": [F.col("score").desc()], "by_name": [F.col("name")]})
    row = ranked.agg(F.count("*"), F.countDistinct("key"), F.countDistinct("by_score"), F.min("by_score"), F.max("by_score"),
                     F.countDistinct("by_name"), F.max("by_name"), F.count_if(F.col("by_name") != F.col("name") + 1),
                     F.count_if(F.col("by_score") != n - F.col("score"))).first()
    assert tuple(row) == (n, n, n, 1, n, n, n, 0, 0)
