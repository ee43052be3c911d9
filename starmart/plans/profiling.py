"""Profiles of the raw and prepared tables, as queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import sql_text as q
from starmart.operators import profile
from starmart.plans import production
from starmart.sources.tables import ARRIVAL_ORDER, RAW_TABLES, read_table

# Numeric columns of the prepared production runs, in fact order.
RUN_MEASURES = (
    "RunID",
    "LineID",
    "ProductID",
    "UnitsProduced",
    "DefectUnits",
    "DowntimeMinutes",
    "DefectRatePct",
)


def run_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.stack_frames(
        [
            profile.row_count(read_table(spark, folder, t)).select(
                F.lit(t).alias("table_name"), "rows"
            )
            for t in RAW_TABLES
        ]
    )


def run_dataset_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return profile.stack_frames(
        [profile.table_shape(read_table(spark, folder, t), t) for t in RAW_TABLES]
    )


def run_inspect_table(spark: SparkSession, folder: str) -> DataFrame:
    return profile.inspect_table(read_table(spark, folder, "batch_runs"))


def run_missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_value_profile(read_table(spark, folder, "receipts"))


def run_duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.stack_frames(
        [
            profile.duplicate_row_count(read_table(spark, folder, t)).select(
                F.lit(t).alias("table_name"), "duplicate_rows"
            )
            for t in ("shoppers", "receipts", "batch_runs")
        ]
    )


def run_preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview_rows(read_table(spark, folder, "shoppers"), ARRIVAL_ORDER, 5)


def run_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    runs = production.prepare_runs(read_table(spark, folder, "batch_runs"))
    return profile.numeric_summary(runs, RUN_MEASURES)


def run_approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    runs = production.prepare_runs(read_table(spark, folder, "batch_runs"))
    return profile.approx_numeric_summary(runs, RUN_MEASURES)


def run_late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (table, days between the event date and the landing date)."""
    from starmart.functions.dates import parse_date

    def lags(name: str, date_column: str) -> DataFrame:
        lines = read_table(spark, folder, name).select(
            "src_file", "src_line", date_column, "landed_at"
        ).dropDuplicates(["src_file", "src_line"])
        event = parse_date(date_column)
        return lines.select(
            F.lit(name).alias("table_name"),
            F.datediff(F.to_date("landed_at"), event).cast("int").alias("lag_days"),
        ).where(F.col("lag_days").isNotNull())

    both = lags("receipts", "sale_date").unionByName(lags("batch_runs", "run_date"))
    return both.groupBy("table_name", "lag_days").agg(F.count(F.lit(1)).alias("rows"))


def resend_profile(raw: DataFrame, key: str, payload: list[str], label: str) -> DataFrame:
    """How often keys are delivered again, and whether the values change.

    Each distinct delivered line (src_file, src_line) counts once.  One row:
    keys (distinct non-null keys), resent_keys (keys on two or more lines),
    changed_keys (keys whose delivered values differ between lines),
    mean_resend_days and max_resend_days (days between a resent key's first and
    last landing).  This is what a first-arrival load leaves out.
    """
    lines = raw.where(F.col(key).isNotNull())
    # A key was resent exactly when its smallest and largest line differ, and its values changed
    # exactly when its smallest and largest payload differ.  Neither needs a distinct count.
    line, content = F.struct("src_file", "src_line"), F.struct(*payload)
    per_key = lines.groupBy(key).agg(
        F.min(line).alias("_first_line"),
        F.max(line).alias("_last_line"),
        F.min(content).alias("_low"),
        F.max(content).alias("_high"),
        F.datediff(F.max(F.to_date("landed_at")), F.min(F.to_date("landed_at"))).alias("_days"),
    )
    resent = F.col("_first_line") != F.col("_last_line")
    return per_key.agg(
        F.lit(label).alias("table_name"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(resent).alias("resent_keys"),
        F.count_if(~F.col("_low").eqNullSafe(F.col("_high"))).alias("changed_keys"),
        F.avg(F.when(resent, F.col("_days"))).alias("mean_resend_days"),
        F.max(F.when(resent, F.col("_days"))).cast("int").alias("max_resend_days"),
    )


def run_correction_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Resent and corrected keys of the raw sales and run deliveries."""
    receipts = read_table(spark, folder, "receipts")
    runs = read_table(spark, folder, "batch_runs")
    provenance = {"src_file", "src_line", "landed_at"}
    return resend_profile(
        receipts, "transaction_id", [c for c in receipts.columns if c not in provenance], "receipts"
    ).unionByName(
        resend_profile(runs, "run_id", [c for c in runs.columns if c not in provenance], "batch_runs")
    )


# ------------------------------------------------ results restated as DuckDB SQL

ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in RAW_TABLES
)

DATASET_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows, "
    f"CAST((SELECT COUNT(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns FROM {t}"
    for t in RAW_TABLES
)

DUPLICATE_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COALESCE(SUM(_n - 1), 0) AS BIGINT) AS duplicate_rows "
    f"FROM (SELECT *, COUNT(*) AS _n FROM {t} GROUP BY ALL)"
    for t in ("shoppers", "receipts", "batch_runs")
)

PREVIEW_ROWS_SQL = "SELECT * FROM shoppers ORDER BY landed_at, src_file, src_line LIMIT 5"

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT table_name, lag_days, COUNT(*) AS rows FROM (
  SELECT 'receipts' AS table_name,
         CAST(date_diff('day', {q.date('sale_date')}, CAST(landed_at AS DATE)) AS INTEGER) AS lag_days
  FROM (SELECT DISTINCT src_file, src_line, sale_date, landed_at FROM receipts)
  UNION ALL
  SELECT 'batch_runs',
         CAST(date_diff('day', {q.date('run_date')}, CAST(landed_at AS DATE)) AS INTEGER)
  FROM (SELECT DISTINCT src_file, src_line, run_date, landed_at FROM batch_runs))
WHERE lag_days IS NOT NULL GROUP BY table_name, lag_days
"""

def _resend_sql(table: str, key: str, payload: str) -> str:
    return f"""
SELECT '{table}' AS table_name, COUNT(*) AS keys, COUNT(*) FILTER (WHERE n > 1) AS resent_keys,
       COUNT(*) FILTER (WHERE v > 1) AS changed_keys,
       AVG(d) FILTER (WHERE n > 1) AS mean_resend_days,
       CAST(MAX(d) FILTER (WHERE n > 1) AS INTEGER) AS max_resend_days
FROM (SELECT {key}, COUNT(*) AS n, COUNT(DISTINCT ({payload})) AS v,
             date_diff('day', MIN(CAST(landed_at AS DATE)), MAX(CAST(landed_at AS DATE))) AS d
      FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL GROUP BY {key})
"""


CORRECTION_PROFILE_SQL = (
    _resend_sql(
        "receipts",
        "transaction_id",
        "transaction_id, sale_date, customer_id, product_id, store_id, campaign_id, sale_amount",
    )
    + " UNION ALL "
    + _resend_sql(
        "batch_runs",
        "run_id",
        "run_id, run_date, line_id, product_id, shift_name, units_produced, defect_units, "
        "downtime_minutes, defect_rate_pct",
    )
)


def _rounded(e: str) -> str:
    return f"round_even(({e}) * 100, 0) / 100"


def _summary_sql(column: str) -> str:
    r = _rounded
    v = f"CAST({column} AS DOUBLE)"
    return (
        f"SELECT '{column}' AS column_name, COUNT({v}) AS count, {r(f'AVG({v})')} AS mean, "
        f"{r(f'STDDEV_SAMP({v})')} AS std, {r(f'MIN({v})')} AS min, "
        f"{r(f'QUANTILE_CONT({v}, 0.25)')} AS q25, {r(f'QUANTILE_CONT({v}, 0.5)')} AS q50, "
        f"{r(f'QUANTILE_CONT({v}, 0.75)')} AS q75, {r(f'MAX({v})')} AS max "
        f"FROM {q.prepared_runs()} r"
    )


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(_summary_sql(c) for c in RUN_MEASURES)

_RECEIPT_TEXT = ("sale_date", "sale_amount", "src_file")
_RECEIPT_OTHER = ("transaction_id", "customer_id", "product_id", "store_id", "campaign_id", "src_line", "landed_at")

MISSING_VALUE_PROFILE_SQL = f"""
WITH counts AS (
  {" UNION ALL ".join(
      [f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {q.missing(c)}) AS BIGINT) AS missing FROM receipts" for c in _RECEIPT_TEXT]
      + [f"SELECT '{c}', CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM receipts" for c in _RECEIPT_OTHER]
  )})
SELECT column_name, missing FROM counts WHERE missing > 0
UNION ALL SELECT '__total__', CAST(SUM(missing) AS BIGINT) FROM counts
"""
