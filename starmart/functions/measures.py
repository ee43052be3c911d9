"""Derived measures and report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import _col

# Price tier rule: below the first bound is Low, below the second Medium, else High.
PRICE_TIER_BOUNDS = (335.0, 667.0)
PRICE_TIER_LABELS = ("Low", "Medium", "High", "Unknown")


def price_tier(
    price: Column | str,
    bounds: tuple[float, float] = PRICE_TIER_BOUNDS,
    labels: tuple[str, str, str, str] = PRICE_TIER_LABELS,
) -> Column:
    """Tier label of a price; a missing price is the fourth label ('Unknown')."""
    p = _col(price)
    low, medium, high, unknown = labels
    return (
        F.when(p.isNull() | F.isnan(p), F.lit(unknown))
        .when(p < bounds[0], F.lit(low))
        .when(p < bounds[1], F.lit(medium))
        .otherwise(F.lit(high))
    )


def percent_of_total(part: Column | str, total: Column | str) -> Column:
    """part / total * 100, or 0.0 when the total is 0 or null."""
    part, total = _col(part), _col(total)
    return F.when(F.coalesce(total, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        part.cast("double") / total.cast("double") * 100.0
    )


def format_count(value: Column | str, unit: str) -> Column:
    """Whole number with comma thousands separators and a unit word.

    1234567 with unit 'units' gives '1,234,567 units'; halves round to even.
    """
    v = _col(value).cast("double")
    return F.concat(F.format_number(F.rint(v), 0), F.lit(" " + unit))


def format_percent(value: Column | str) -> Column:
    """Plain decimal text followed by '%' (3.0 gives '3.0%', 4.15 gives '4.15%')."""
    return F.concat(_col(value).cast("double").cast("string"), F.lit("%"))
