"""Calendar buckets of a day, for grouping metrics at any grain.

Weeks start on Sunday. ``week_num`` counts weeks of the year the same way: days before the
year's first Sunday are week 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.numbers import col_


def week_start(d: str | Column) -> Column:
    """The Sunday on or before the day."""
    day = col_(d)
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(d: str | Column) -> Column:
    return F.trunc(col_(d), "month")


def week_num(d: str | Column) -> Column:
    day = col_(d)
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def grain(name: str, d: str | Column = "date_day", monday_weeks: bool = False) -> Column:
    """One calendar bucket of ``d`` by name (``day``, ``week``, ``month``, ... ``year_num``).

    With ``monday_weeks`` a week starts on Monday and ``week_num`` is its ISO number.
    """
    day = col_(d)
    grains = {
        "day": lambda: day,
        "week": lambda: F.trunc(day, "week") if monday_weeks else week_start(day),
        "month": lambda: month_start(day),
        "quarter": lambda: F.trunc(day, "quarter"),
        "year": lambda: F.trunc(day, "year"),
        "day_of_week_index": lambda: F.dayofweek(day),
        "day_of_week_name": lambda: F.date_format(day, "EEEE"),
        "day_of_month_num": lambda: F.dayofmonth(day),
        "day_of_year_num": lambda: F.dayofyear(day),
        "week_num": lambda: F.weekofyear(day) if monday_weeks else week_num(day),
        "month_num": lambda: F.month(day),
        "month_name": lambda: F.date_format(day, "MMMM"),
        "quarter_num": lambda: F.quarter(day),
        "quarter_name": lambda: F.concat(F.lit("Q"), F.quarter(day).cast("string")),
        "year_num": lambda: F.year(day),
    }
    return grains[name]().alias(name)


GRAINS = (
    "day",
    "week",
    "month",
    "quarter",
    "year",
    "day_of_week_index",
    "day_of_week_name",
    "day_of_month_num",
    "day_of_year_num",
    "week_num",
    "month_num",
    "month_name",
    "quarter_num",
    "quarter_name",
    "year_num",
)


def with_date_grains(df, grains=GRAINS, d: str = "date_day"):
    """Adds the named calendar buckets of ``d`` as columns."""
    return df.withColumns({g: grain(g, d) for g in grains})
