"""Lenient number parsing and explicit rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import _col, strip_space

# An optionally signed decimal number with optional fraction and exponent.
# Thousands separators, currency signs, a trailing d or f, NaN and infinity do
# not match, although Spark's own cast would accept some of them.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Money that must stay one decimal, for ordering and running totals: amounts up to 32 digits.
MONEY_TYPE = "decimal(38,6)"


def _valid_number_text(c: Column | str) -> tuple[Column, Column]:
    s = strip_space(_col(c))
    return s, s.rlike(DECIMAL_TEXT_PATTERN)


def number_text(c: Column | str) -> Column:
    """Text without outer white space if it is a plain decimal number, else null."""
    s, ok = _valid_number_text(c)
    return F.when(ok, s)


def exact_parts(number: Column | str) -> Column:
    """A number (or valid number text) as parts that can be summed without a size limit.

    ``units`` holds whole units of numbers below 10**28 and ``fraction`` what is left of those below
    10**20, to 16 places; their sums are exact and do not depend on the order of rows.  ``rest``
    holds numbers that are larger, or too small for the other parts, as doubles.
    """
    number = _col(number)
    fine, double = number.try_cast("decimal(38,18)"), number.try_cast("double")
    units = number.try_cast("decimal(28,0)")
    kept = units.isNotNull() & ((double == 0) | fine.isNull() | (fine != 0))
    return F.struct(
        units.alias("units"),
        (fine - fine.cast("decimal(21,0)")).cast("decimal(28,16)").alias("fraction"),
        F.when(~kept & ~F.isnan(double), double).alias("rest"),
    )


def sum_parts(parts: Column | str) -> Column:
    """Aggregate: the sums of numbers given by ``exact_parts``, or of such sums."""
    parts = _col(parts)
    return F.struct(*[F.sum(parts[name]).alias(name) for name in ("units", "fraction", "rest")])


def minus_parts(total: Column | str, other: Column | str) -> Column:
    """The difference of two numbers or sums in parts; missing parts count as zero."""
    total, other = _col(total), _col(other)
    difference = lambda name: F.coalesce(total[name], F.lit(0)) - F.coalesce(other[name], F.lit(0))
    return F.struct(*[difference(name).alias(name) for name in ("units", "fraction", "rest")])


def parts_value(total: Column | str) -> Column:
    """The number that ``exact_parts`` or ``sum_parts`` stand for, as a double; null if all parts are null."""
    total = _col(total)
    units, fraction = total["units"], F.coalesce(total["fraction"], F.lit(0))
    exact = (units.try_cast("decimal(18,0)") + fraction).cast("double")  # rounds once
    whole = F.coalesce(exact, units.cast("double") + fraction.cast("double"))
    return F.when(total["rest"].isNull(), whole).otherwise(F.coalesce(whole, F.lit(0.0)) + total["rest"])


def parse_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number is null."""
    s, ok = _valid_number_text(c)
    return F.when(ok, s.try_cast("double"))


def parse_decimal(c: Column | str, decimal_type: str = MONEY_TYPE) -> Column:
    """Text to an exact decimal (money by default); bad text is null."""
    s, ok = _valid_number_text(c)
    return F.when(ok, s.try_cast(decimal_type))


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round as if the double were scaled by 10**places first; ties away from zero."""
    scale = 10.0**places
    return F.round(_col(c) * scale, 0) / scale


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round as if the double were scaled by 10**places first; ties to even."""
    scale = 10.0**places
    return F.rint(_col(c) * scale) / scale


def to_int_half_even(c: Column | str) -> Column:
    """Round a double to the nearest integer, halves to even (1.5 and 2.5 give 2)."""
    return F.rint(_col(c)).try_cast("int")
