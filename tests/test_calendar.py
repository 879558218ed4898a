"""Every attribute of the calendar against Python's own calendar arithmetic."""

from __future__ import annotations

import calendar
import datetime as dt

from shoplake.functions.calendar import calendar_generate

DAY = dt.timedelta(days=1)


def _year_before(day: dt.date) -> dt.date:
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def _month_end(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def _sunday(day: dt.date) -> dt.date:
    return day - DAY * (day.isoweekday() % 7)


def _monday(day: dt.date) -> dt.date:
    return day - DAY * day.weekday()


def _expected(day: dt.date) -> dict:
    before, quarter = _year_before(day), (day.month - 1) // 3 + 1
    return {
        "date_day": day, "prior_date_day": day - DAY, "next_date_day": day + DAY, "prior_year_date_day": before,
        "prior_year_over_year_date_day": day - 364 * DAY, "day_of_week": day.isoweekday() % 7 + 1, "day_of_week_iso": day.isoweekday(),
        "day_of_week_name": calendar.day_name[day.weekday()], "day_of_week_name_short": calendar.day_abbr[day.weekday()],
        "day_of_month": day.day, "day_of_year": day.timetuple().tm_yday,
        "week_start_date": _sunday(day), "week_end_date": _sunday(day) + 6 * DAY,
        "prior_year_week_start_date": _sunday(before), "prior_year_week_end_date": _sunday(before) + 6 * DAY,
        "week_of_year": (_sunday(day).timetuple().tm_yday - 1) // 7 + 1,
        "iso_week_start_date": _monday(day), "iso_week_end_date": _monday(day) + 6 * DAY,
        "prior_year_iso_week_start_date": _monday(before), "prior_year_iso_week_end_date": _monday(before) + 6 * DAY,
        "iso_week_of_year": day.isocalendar().week, "prior_year_iso_week_of_year": before.isocalendar().week,
        "month_of_year": day.month, "month_name": calendar.month_name[day.month], "month_name_short": calendar.month_abbr[day.month],
        "month_start_date": day.replace(day=1), "month_end_date": _month_end(day),
        "prior_year_month_start_date": before.replace(day=1), "prior_year_month_end_date": _month_end(before),
        "quarter_of_year": quarter, "quarter_start_date": dt.date(day.year, 3 * quarter - 2, 1),
        "quarter_end_date": _month_end(dt.date(day.year, 3 * quarter, 1)),
        "year_number": day.year, "year_start_date": dt.date(day.year, 1, 1), "year_end_date": dt.date(day.year, 12, 31),
    }


def test_every_day_has_every_attribute(spark):
    start, end = dt.date(2020, 1, 1), dt.date(2030, 12, 31)
    got = [row.asDict() for row in calendar_generate(spark).orderBy("date_day").collect()]
    assert got == [_expected(start + n * DAY) for n in range((end - start).days)]
