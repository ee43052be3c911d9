"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("shoppers", "goods", "receipts", "prod_lines", "food_products", "batch_runs")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", 0) for x in row)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def mismatches(spark_rows, oracle_rows, limit: int = 5) -> list:
    a, b = normalised(spark_rows), normalised(oracle_rows)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    return [("spark only", r) for r in list(sa - sb)[:limit]] + [
        ("oracle only", r) for r in list(sb - sa)[:limit]
    ] + [("counts", len(a), len(b))]
