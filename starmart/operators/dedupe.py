"""Keep the first- or last-arriving row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import ARRIVAL_ORDER


def keep_first(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """One row per key: the row that comes first in ``order`` (ascending).

    Spark has no row order, so "first" is defined by explicit order columns.  The
    rows are packed into a struct whose leading fields are the order columns, and
    the per-key minimum of that struct is the earliest row.  This is an aggregate,
    so a key repeated many times is combined on the map side before the shuffle;
    a window over the key would put a hot key into one task.  The result does not
    depend on how the input is split or ordered, and applying it twice changes
    nothing.  Columns keep their names, types and order.
    """
    return _keep(df, keys, order, F.min)


def keep_last(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """One row per key: the row that comes last in ``order``; else as :func:`keep_first`."""
    return _keep(df, keys, order, F.max)


def _keep(df: DataFrame, keys: str | Sequence[str], order: Sequence[str], pick) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    kept = df.groupBy(*keys).agg(pick(packed).alias("_kept"))
    return kept.select(
        *[F.col(c) if c in keys else F.col("_kept." + c).alias(c) for c in df.columns]
    )
