"""Operators: first-arrival dedupe, key checks, grouped totals, profiles, sketches
and ranked cut-offs, against brute-force versions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.operators import (
    count_violations,
    foreign_key_violations,
    grand_total,
    group_sum,
    group_sum_known_keys,
    keep_first,
    primary_key_violations,
    top_n,
)
from starmart.operators.constraints import Reference
from starmart.operators.profile import duplicate_row_count, missing_value_profile, numeric_summary, select_numeric
from starmart.operators.ranking import smallest_prefix_reaching
from starmart.operators.sketches import frequent_items

T0 = dt.datetime(2024, 1, 1)


def _arrivals(spark, rows):
    return spark.createDataFrame(
        rows, "k bigint, v string, landed_at timestamp_ntz, src_file string, src_line bigint"
    )


def test_keep_first_takes_earliest_arrival(spark):
    rows = [
        (1, "late", T0 + dt.timedelta(days=3), "b.csv", 1),
        (1, "first", T0, "a.csv", 9),
        (1, "first", T0, "a.csv", 9),
        (1, "same time, later file", T0, "b.csv", 1),
        (2, "only", T0, "a.csv", 2),
        (None, "null key", T0, "a.csv", 3),
    ]
    got = {r["k"]: r["v"] for r in keep_first(_arrivals(spark, rows), "k").collect()}
    assert got == {1: "first", 2: "only", None: "null key"}


def test_keep_first_is_idempotent_and_split_independent(spark):
    rnd = random.Random(7)
    rows = [
        (rnd.randrange(30), f"v{i}", T0 + dt.timedelta(minutes=rnd.randrange(500)), f"f{rnd.randrange(3)}", i)
        for i in range(400)
    ]
    df = _arrivals(spark, rows)
    once = sorted(map(tuple, keep_first(df, "k").collect()))
    twice = sorted(map(tuple, keep_first(keep_first(df, "k"), "k").collect()))
    split = sorted(map(tuple, keep_first(df.repartition(7), "k").collect()))
    assert once == twice == split
    expected = (
        pd.DataFrame(rows, columns=["k", "v", "landed_at", "src_file", "src_line"])
        .sort_values(["landed_at", "src_file", "src_line"])
        .groupby("k", as_index=False)
        .first()
    )
    assert {r[0]: r[1] for r in once} == dict(zip(expected.k, expected.v))


def test_primary_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,), (3,)], "id bigint")
    got = {(r["id"], r["rows"], r["reason"]) for r in primary_key_violations(df, "id").collect()}
    assert got == {(1, 2, "repeated"), (None, 1, "null"), (3, 3, "repeated")}


def test_foreign_key_violations_allow_null(spark):
    fact = spark.createDataFrame([(1, 10, 100), (2, None, 100), (3, 11, 999), (4, 12, 998)], "t bigint, c bigint, p bigint")
    dim_c = spark.createDataFrame([(10,), (11,)], "c bigint")
    dim_p = spark.createDataFrame([(100,)], "p bigint")
    refs = [Reference("c", dim_c, "c"), Reference("p", dim_p, "p")]
    got = {tuple(r) for r in foreign_key_violations(fact, "t", refs).collect()}
    assert got == {(3, "p", 999), (4, "c", 12), (4, "p", 998)}
    # Row 4 breaks two rules but counts once.
    assert count_violations(fact, "t", refs) == 2


def test_count_violations_against_stored_rows(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "id bigint")
    stored = spark.createDataFrame([(5,)], "id bigint")
    assert count_violations(df, "id", stored=stored) == 4


def test_two_null_rules_for_grouping(spark):
    df = spark.createDataFrame([("a", None), (None, "1"), ("b", "2")], "k string, v string")
    df = df.select("k", F.col("v").cast("decimal(18,2)").alias("v"))
    known = {r[0]: r[1] for r in group_sum_known_keys(df, "k", "v", "s").collect()}
    sql = {r[0]: r[1] for r in group_sum(df, "k", "v", "s").collect()}
    assert known == {"a": 0.0, "b": 2.0}
    assert sql == {"a": None, None: 1.0, "b": 2.0}


def test_grand_total_is_partition_independent(spark):
    rnd = random.Random(3)
    values = [(f"{rnd.randrange(100000) / 100:.2f}",) for _ in range(2000)]
    df = spark.createDataFrame(values, "v string").select(F.col("v").cast("decimal(18,2)").alias("v"))
    a = grand_total(df.repartition(1), "v", "t").first()[0]
    b = grand_total(df.repartition(7), "v", "t").first()[0]
    exact = float(sum(Decimal(v[0]) for v in values))
    assert a == b == exact
    assert grand_total(df.limit(0), "v", "t").first()[0] == 0.0


def test_top_n_ties_and_validation(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 1.0)], "Name string, SaleAmount double")
    assert [r[0] for r in top_n(df, "SaleAmount", ["Name"], 1).collect()] == ["a"]
    assert top_n(df.limit(0), "SaleAmount", ["Name"], 1).count() == 0
    with pytest.raises(ValueError):
        top_n(df, "SaleAmount", ["Name"], 0)


def test_missing_value_profile(spark):
    df = spark.createDataFrame([("NA", 1), ("", None), ("x", 2), (" NA", 3)], "s string, n bigint")
    got = {r[0]: r[1] for r in missing_value_profile(df).collect()}
    assert got == {"s": 2, "n": 1, "__total__": 3}
    clean = spark.createDataFrame([("x", 1)], "s string, n bigint")
    assert {r[0]: r[1] for r in missing_value_profile(clean).collect()} == {"__total__": 0}


def test_duplicate_rows_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (None, None), (None, None), (1, "b")], "x bigint, y string")
    assert duplicate_row_count(df).first()[0] == 3


def test_duplicate_rows_are_compared_beyond_their_hash(spark):
    # a null adds nothing to a row's hash, so these two different rows share one
    df = spark.createDataFrame([("a", None), (None, "a"), ("b", "c"), ("b", "c")], "x string, y string")
    assert duplicate_row_count(df).first()[0] == 1
    assert duplicate_row_count(df.limit(0)).first()[0] == 0


def test_quartiles_by_narrowing_match_numpy(spark, monkeypatch):
    """A small limit on fetched values forces several passes, over ties, skew and NaN."""
    from starmart.operators import selection

    monkeypatch.setattr(selection, "FETCH", 5)
    rnd = random.Random(3)
    rows = [(rnd.gauss(0, 1), 7.0 if n % 3 else float(n), float("nan") if n % 2 else rnd.random() ** 9, None if n % 5 else n) for n in range(20011)]
    df = spark.createDataFrame(rows, "spread double, hot double, broken double, sparse bigint").repartition(5)
    found = {r["column_name"]: r for r in numeric_summary(df).collect()}
    for i, name in enumerate(df.columns):
        values = np.sort([float(r[i]) for r in rows if r[i] is not None])
        for q in (25, 50, 75):
            at = (len(values) - 1) * q / 100
            low, part = int(at), at % 1
            expected = values[low] if not part else values[low] * (1 - part) + values[low + 1] * part
            assert found[name][f"q{q}"] == pytest.approx(expected, abs=0.0051, nan_ok=True), (name, q)


def test_a_misleading_sketch_only_costs_passes(spark):
    from starmart.operators.selection import GRID, values_at_ranks

    df = spark.range(0, 30000).select(F.col("id").cast("double").alias("v"))
    for wrong in (-5.0, 100.0, 29000.0, 1e9):
        ranks = {0, 15000, 29999}
        assert values_at_ranks(df, {"v": ranks}, {"v": (30000, [wrong] * (GRID + 1))}) == {("v", r): float(r) for r in ranks}


def test_numeric_summary_matches_pandas(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v bigint")
    row = numeric_summary(df, ["v"]).first().asDict()
    assert row == {"column_name": "v", "count": 4, "mean": 4.0, "std": 4.08, "min": 1.0,
                   "q25": 1.75, "q50": 2.5, "q75": 4.75, "max": 10.0}
    s = pd.Series([1, 2, 3, 10])
    assert round(s.std(), 2) == row["std"] and s.quantile(0.25) == row["q25"]
    empty = spark.createDataFrame([], "v bigint")
    assert numeric_summary(empty, ["v"]).count() == 0
    nulls = spark.createDataFrame([(None,), (None,)], "v bigint")
    r = numeric_summary(nulls, ["v"]).first()
    assert r["count"] == 0 and r["mean"] is None and r["q50"] is None


def test_frequent_items_bounds(spark):
    rnd = random.Random(11)
    keys = [100000] * 3000 + [rnd.randrange(1, 60) for _ in range(20000)] + [rnd.randrange(1000, 90000) for _ in range(7000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "customer_id bigint").repartition(5)
    got = {r[0]: r[1] for r in frequent_items(df, "customer_id", 0.01, 0.001).collect()}
    n = len(keys)
    true = Counter(keys)
    for k, c in true.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert true[k] - 0.001 * n <= est <= true[k]
    assert 100000 in got


def test_smallest_prefix_matches_brute_force(spark):
    rnd = random.Random(5)
    values = [(i, Decimal(rnd.choice([0, 0, 1, 5, 50, 1000])) + Decimal(rnd.randrange(100)) / 100) for i in range(500)]
    df = spark.createDataFrame(values, "id bigint, revenue decimal(38,2)")
    order = [F.col("revenue").desc(), F.col("id").asc()]
    k, top, total, n = smallest_prefix_reaching(df, "revenue", order, Decimal("0.8"), partitions=6)
    ranked = sorted(values, key=lambda r: (-r[1], r[0]))
    all_sum = sum(v for _, v in values)
    running, want = Decimal(0), None
    for i, (_, v) in enumerate(ranked, 1):
        running += v
        if running >= all_sum * Decimal("0.8"):
            want = (i, running)
            break
    assert (k, top, total, n) == (want[0], want[1], all_sum, 500)


def test_exact_quantiles_match_numpy_with_a_hot_value(spark):
    import numpy as np

    from starmart.operators.ranking import exact_quantiles

    rnd = random.Random(9)
    rows = [("a", 0.0)] * 700 + [("a", float(rnd.randrange(1000))) for _ in range(1300)]
    rows += [("b", float(v)) for v in (1, 2, 3, 10)] + [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], partitions=7)
    for g in ("a", "b", "c"):
        vs = np.array([v for k, v in rows if k == g])
        for p in (0.25, 0.5, 0.75):
            assert abs(got[(g, p)] - np.quantile(vs, p)) < 1e-9


def test_exact_quantiles_with_integer_groups(spark):
    from starmart.operators.ranking import exact_quantiles

    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 10)] + [(2, 4.0)], "g bigint, v double")
    got = exact_quantiles(df, "g", "v", [0.25, 0.5])
    assert got == {(1, 0.25): 1.75, (1, 0.5): 2.5, (2, 0.25): 4.0, (2, 0.5): 4.0}


def test_numeric_columns_and_missing_cells(spark):
    nan = float("nan")
    df = spark.createDataFrame([("NA", nan, 1, None), ("x", 1.0, None, True), (None, None, 2, False)], "s string, d double, i int, b boolean")
    assert select_numeric(df).columns == ["d", "i"]
    found = {r[0]: r[1] for r in missing_value_profile(df).collect()}
    assert {c: found[c] for c in "sdib"} == {"s": 2, "d": 2, "i": 1, "b": 1}
