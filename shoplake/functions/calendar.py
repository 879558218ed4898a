"""Calendar (date dimension) generation.

One row per day in a half-open range, with the usual calendar attributes.
The rows come from ``spark.range``, so nothing is built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)  # exclusive


def in_calendar(day: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """The day itself when the calendar holds it, else NULL.

    The calendar is one contiguous run of days, so membership is a range test
    and needs no join.
    """
    return F.when((day >= F.lit(start)) & (day < F.lit(end)), day)


def _sunday_week_start(d: Column) -> Column:
    # dayofweek: Sunday = 1 ... Saturday = 7
    return F.date_sub(d, F.dayofweek(d) - 1)


def _iso_week_start(d: Column) -> Column:
    # weekday: Monday = 0 ... Sunday = 6
    return F.date_sub(d, F.weekday(d))


def calendar_generate(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Days from ``start`` (inclusive) to ``end`` (exclusive) with calendar attributes."""
    n_days = (end - start).days
    d = F.col("date_day")
    prior_year_day = F.add_months(d, -12)
    return (
        spark.range(n_days)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
        .select(
            d,
            F.date_sub(d, 1).alias("prior_date_day"),
            F.date_add(d, 1).alias("next_date_day"),
            prior_year_day.alias("prior_year_date_day"),
            F.date_sub(d, 364).alias("prior_year_over_year_date_day"),
            F.dayofweek(d).alias("day_of_week"),
            (F.weekday(d) + 1).alias("day_of_week_iso"),
            F.date_format(d, "EEEE").alias("day_of_week_name"),
            F.date_format(d, "EEE").alias("day_of_week_name_short"),
            F.dayofmonth(d).alias("day_of_month"),
            F.dayofyear(d).alias("day_of_year"),
            _sunday_week_start(d).alias("week_start_date"),
            F.date_add(_sunday_week_start(d), 6).alias("week_end_date"),
            _sunday_week_start(prior_year_day).alias("prior_year_week_start_date"),
            F.date_add(_sunday_week_start(prior_year_day), 6).alias("prior_year_week_end_date"),
            F.floor((F.dayofyear(_sunday_week_start(d)) - 1) / 7 + 1).cast("int").alias("week_of_year"),
            _iso_week_start(d).alias("iso_week_start_date"),
            F.date_add(_iso_week_start(d), 6).alias("iso_week_end_date"),
            _iso_week_start(prior_year_day).alias("prior_year_iso_week_start_date"),
            F.date_add(_iso_week_start(prior_year_day), 6).alias("prior_year_iso_week_end_date"),
            F.weekofyear(d).alias("iso_week_of_year"),
            F.weekofyear(prior_year_day).alias("prior_year_iso_week_of_year"),
            F.month(d).alias("month_of_year"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.date_format(d, "MMM").alias("month_name_short"),
            F.trunc(d, "month").alias("month_start_date"),
            F.last_day(d).alias("month_end_date"),
            F.trunc(prior_year_day, "month").alias("prior_year_month_start_date"),
            F.last_day(prior_year_day).alias("prior_year_month_end_date"),
            F.quarter(d).alias("quarter_of_year"),
            F.trunc(d, "quarter").alias("quarter_start_date"),
            F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end_date"),
            F.year(d).alias("year_number"),
            F.trunc(d, "year").alias("year_start_date"),
            F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1).alias("year_end_date"),
        )
    )
