"""Registered queries without a SQL statement, against brute-force versions
computed with pandas over the same raw tables."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from starmart.plans import profiling, sales_reports
from tests.oracle_compare import duckdb_rows
from starmart.functions import sql_text as q


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_pareto_cutoff_matches_brute_force(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    row = sales_reports.run_customer_pareto_cutoff(spark, folder).first()
    cols, sales = duckdb_rows(folder, f"SELECT CustomerID, CAST(SaleAmount AS DECIMAL(18,2)) FROM {q.prepared_sales()} s")
    _, customers = duckdb_rows(folder, f"SELECT CustomerID FROM {q.prepared_customers()} c")
    known = {c[0] for c in customers}
    revenue = {c: Decimal(0) for c in known}
    for cid, amount in sales:
        if cid in known and amount is not None:
            revenue[cid] += amount
    ranked = sorted(revenue.items(), key=lambda kv: (-kv[1], kv[0]))
    total = sum(revenue.values())
    running, k = Decimal(0), 0
    for k, (_, v) in enumerate(ranked, 1):
        running += v
        if running >= total * Decimal("0.8"):
            break
    assert row["customers"] == len(known)
    assert row["total_revenue"] == float(total)
    assert row["cutoff"] == k
    assert abs(row["cutoff_share_pct"] - float(running / total * 100)) < 1e-9


def test_approx_summary_ranks_within_one_percent(spark, sf001):
    rows = {r["column_name"]: r for r in profiling.run_approx_numeric_summary(spark, sf001).collect()}
    _, runs = duckdb_rows(sf001, f"SELECT * FROM {q.prepared_runs()} r")
    frame = pd.DataFrame(runs, columns=["RunID", "RunDate", "LineID", "ProductID", "ShiftName", "UnitsProduced", "DefectUnits", "DowntimeMinutes", "DefectRatePct"])
    for c in profiling.RUN_MEASURES:
        vs = np.sort(frame[c].dropna().astype(float).to_numpy())
        n = len(vs)
        r = rows[c]
        assert r["count"] == n and r["min"] == vs[0] and r["max"] == vs[-1]
        assert abs(r["mean"] - vs.mean()) < 1e-6 * max(1.0, abs(vs.mean()))
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo, hi = np.searchsorted(vs, r[key], "left"), np.searchsorted(vs, r[key], "right")
            assert lo < hi
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_inspect_table_lists_schema_and_counts(spark, sf001):
    rows = profiling.run_inspect_table(spark, sf001).orderBy("ordinal").collect()
    table = spark.read.parquet(f"{sf001}/batch_runs.parquet")
    assert [r["column_name"] for r in rows] == table.columns
    assert rows[-1]["data_type"] == "timestamp_ntz"
    assert {r["rows"] for r in rows} == {table.count()} and {r["columns"] for r in rows} == {12}
