"""Exact order statistics of whole columns, found by narrowing instead of sorting.

A sketch of a column names values whose ranks are known roughly.  The two that enclose a wanted
rank become the bounds of the next pass, which counts exactly what lies below and between them.
Each pass narrows a column about three-hundredfold, until the values left are few enough to
fetch.  Nothing is shuffled but one row of results per task, and no column is stored.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 1000  # steps into which a sketch divides the values
ACCURACY = 10_000  # a sketch misses a rank by at most one part in this
FETCH = 10_000  # so many values at most are fetched and looked up by position


class Span(NamedTuple):
    """The values strictly between two bounds (None: no bound); NaN lies outside every span."""

    column: str
    low: float | None
    high: float | None


class Known(NamedTuple):
    """What a pass found out about a span: values before it, values in it, and their sketch."""

    span: Span
    before: int
    size: int
    grid: list[float] | None


def value_sketch(values: Column) -> Column:
    """``GRID + 1`` values of a column, evenly spread over its ranks, smallest and largest included."""
    ranks = F.expr(f"array({', '.join(f'{i / GRID}D' for i in range(GRID + 1))})")  # one call instead of a thousand
    return F.percentile_approx(values, ranks, ACCURACY)


def _narrowed(known: Known, rank: int) -> tuple[Span, bool]:
    """The span to look at next for a rank, and whether its values are few enough to fetch."""
    if known.size <= FETCH or not known.grid:
        return known.span, known.size <= FETCH
    step = (rank - known.before) * GRID // known.size
    low = known.grid[step - 1] if step >= 1 else known.span.low
    high = known.grid[step + 2] if step + 2 <= GRID else known.span.high
    return Span(known.span.column, low, high), 4 * known.size // GRID <= FETCH


def _measured(span: Span, fetch: bool) -> Column:
    value = F.col(span.column).cast("double")
    after_low = F.lit(True) if span.low is None else value > span.low
    inside = F.when(after_low & ~F.isnan(value) & (F.lit(True) if span.high is None else value < span.high), value)
    count = lambda bound, test: F.lit(0) if bound is None else F.count_if(test)
    return F.struct(
        count(span.low, value < span.low if span.low is not None else None).alias("below"),
        count(span.low, value == span.low if span.low is not None else None).alias("at_low"),
        F.count(inside).alias("size"),
        count(span.high, after_low & (value == span.high) if span.high is not None else None).alias("at_high"),
        (F.sort_array(F.collect_list(inside)) if fetch else value_sketch(inside)).alias("values"),
    )


def values_at_ranks(df: DataFrame, wanted: Mapping[str, set[int]], sketched: Mapping[str, tuple[int, list[float]]]) -> dict[tuple[str, int], float]:
    """The values at given ranks (from 0, in ascending order) of numeric columns.

    ``sketched`` holds each column's number of values, without nulls and NaN, and its
    :func:`value_sketch`.  Ranks must lie below that number.  Each pass reads ``df`` once
    for all columns; a billion values take three passes.  ``df`` must give the same rows every time.
    """
    found: dict[tuple[str, int], float] = {}
    search = {(c, rank): Known(Span(c, None, None), 0, *sketched[c]) for c, ranks in wanted.items() for rank in ranks}
    while search:
        asked = {key: _narrowed(known, key[1]) for key, known in search.items()}
        distinct = list(dict.fromkeys(asked.values()))
        answers = dict(zip(distinct, df.agg(*[_measured(*ask).alias(f"span_{i}") for i, ask in enumerate(distinct)]).first()))
        ahead = {}
        for key, (span, fetch) in asked.items():
            rank, answer, known = key[1], answers[span, fetch], search[key]
            start = answer["below"] + answer["at_low"]
            end = start + answer["size"]
            if rank < answer["below"]:  # the sketch was off: look below the span
                ahead[key] = Known(Span(span.column, known.span.low, span.low), known.before, answer["below"] - known.before, None)
            elif rank < start:
                found[key] = span.low
            elif rank < end and fetch:
                found[key] = answer["values"][rank - start]
            elif rank < end:
                ahead[key] = Known(span, start, answer["size"], answer["values"])
            elif rank < end + answer["at_high"]:
                found[key] = span.high
            else:  # the sketch was off: look above the span
                before = end + answer["at_high"]
                ahead[key] = Known(Span(span.column, span.high, known.span.high), before, known.before + known.size - before, None)
        search = ahead
    return found
