"""Lenient date parsing and date-derived attributes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import _col, strip_space

# Accepted date layouts, tried in this order: ISO with optional leading zeros,
# US month/day/year, and ISO with a time of day (the time is dropped).
DEFAULT_DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "yyyy-M-d H:mm:ss")


def parse_date(c: Column | str, formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> Column:
    """Text to date with the first format that accepts the whole stripped text.

    Impossible dates (2023-13-01, 2024-02-30), bare years and other text give null.
    A list of formats is used instead of guessing one, so that the result does not
    depend on row order.
    """
    s = strip_space(_col(c))
    return F.coalesce(*[F.to_date(F.try_to_timestamp(s, F.lit(fmt))) for fmt in formats])


def tenure_years(join_date: Column | str, as_of: _dt.date | str | Column) -> Column:
    """Whole days from the date to ``as_of`` divided by 365.25; null stays null."""
    ref = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    return F.datediff(ref, _col(join_date)) / F.lit(365.25)


def sale_year(d: Column | str) -> Column:
    """Calendar year of a date."""
    return F.year(_col(d))


def quarter_label(d: Column | str) -> Column:
    """'Q1' to 'Q4'; null for a null date."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def year_month(d: Column | str) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(_col(d), "yyyy-MM")
