"""Allocation arithmetic against Python decimals, and the drift bound on the shop's tables."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators.allocation import discount_unit_amount, line_amount, unit_amount

CENT = Decimal("0.01")
UNIT = Decimal("0.00000001")


def _expected(amount: Decimal | None, n: int | None, q: int | None):
    if amount is None or n is None or n == 0:
        unit = None
    else:
        unit = (amount / Decimal(n)).quantize(UNIT, rounding=ROUND_HALF_UP)
    line = None if unit is None or q is None else (unit * q).quantize(CENT, rounding=ROUND_HALF_UP)
    return unit, line


cases = st.lists(
    st.tuples(
        st.one_of(st.none(), st.decimals(min_value=-9999, max_value=99999, places=2, allow_nan=False)),
        st.one_of(st.none(), st.integers(min_value=-3, max_value=40)),
        st.one_of(st.none(), st.integers(min_value=-1, max_value=25)),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(cases)
def test_units_and_lines_round_half_away_from_zero(spark, rows):
    df = spark.createDataFrame(rows, "amount decimal(12,2), n bigint, q int")
    got = df.select(
        unit_amount(F.col("amount"), F.col("n")).alias("unit"),
        line_amount(unit_amount(F.col("amount"), F.col("n")), F.col("q")).alias("line"),
        discount_unit_amount(F.col("amount"), F.col("n")).alias("discount_unit"),
    ).collect()
    for (amount, n, q), row in zip(rows, got):
        unit, line = _expected(amount, n, q)
        assert (row.unit, row.line) == (unit, line)
        assert row.discount_unit == (unit if unit is not None else Decimal(0))


def test_drift_stays_within_rounding(spark, data_root):
    drift = jobs.allocation_drift(spark, f"{data_root}/sf0.01")
    lines = jobs.int_order_items_promos(spark, f"{data_root}/sf0.01")
    negative = lines.where(F.col("quantity") < 0).select("order_id").distinct()
    checked = drift.join(negative, "order_id", "left_anti").join(
        lines.groupBy("order_id").agg(F.max("order_total_quantity").alias("n")), "order_id")
    for r in checked.collect():
        bound = Decimal("0.005") * r.lines + Decimal("0.00000001") * r.n
        for amount in ("shipping_cost", "order_cost", "order_total"):
            value = getattr(r, f"{amount}_drift")
            assert value is None or abs(value) <= bound, (r.order_id, amount, value)
