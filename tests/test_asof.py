"""As-of joins against brute force, and how a hot key is dealt out (all rows are made up for the tests)."""

from __future__ import annotations

import random

import pytest

from shoplake import jobs
from shoplake.operators.asof import join_as_of
from tests.rows import ts

DAYS = [ts(f"2024-01-{day:02d} 00:00") for day in range(1, 29)]


@pytest.fixture()
def shop(spark):
    draw = random.Random(3)
    versions = []
    for key in ("a", "b", "c"):
        cuts = sorted(draw.sample(range(5, 25), 4))
        versions += [(key, DAYS[first], None if last is None else DAYS[last], draw.randint(1, 99)) for first, last in zip(cuts, [*cuts[1:], None])]
    rows = [(k, draw.choice(["a", "b", "c", "d", None]), draw.choice([*DAYS, None])) for k in range(400)]
    rows.append(rows[0])
    return rows, versions


def test_each_row_takes_the_version_valid_at_its_time(spark, shop):
    rows, versions = shop
    history = spark.createDataFrame(versions, "key string, valid_from timestamp, valid_to timestamp, price int")
    joined = join_as_of(spark.createDataFrame(rows, "id int, key string, at timestamp"), history, "key", "at", {"price": "then"}, {"price": "now"})
    want = []
    for number, key, at in rows:
        then = [price for k, start, end, price in versions if k == key and at is not None and start <= at and (end is None or at < end)]
        now = [price for k, _, end, price in versions if k == key and end is None]
        want.append((number, then[0] if then else None, now[0] if now else None))
    assert sorted(((r.id, r.then, r.now) for r in joined.collect()), key=repr) == sorted(want, key=repr)


def test_a_hot_key_is_split_over_tasks(spark, shop):
    _, versions = shop
    rows = spark.range(0, 200_000, 1, 8).selectExpr("id", "if(id % 10 < 9, 'a', concat('k', id)) AS key", "timestamp'2024-01-20 00:00:00' AS at")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        history = spark.createDataFrame(versions, "key string, valid_from timestamp, valid_to timestamp, price int")
        joined = join_as_of(rows, history, "key", "at", {"price": "then"}, {"price": "now"})
        assert len(joined.collect()) == 200_000
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_no_order_line_is_lost_or_doubled(spark, odd_dir):
    priced = jobs.order_items_price_at_order(spark, odd_dir)
    lines = jobs.int_order_items_promos(spark, odd_dir)
    assert priced.count() == lines.count() == priced.select("order_items_id").distinct().count()
