"""Production queries over a folder of raw tables: each function takes the session
and the folder, prepares the runs and dimensions, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions import sql_text as q
from starmart.plans import production
from starmart.plans.workspace import new_run_folder
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.tables import read_table


def prepared_runs(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Prepared runs; ``columns`` limits the fact columns (and so the columns read)."""
    return production.prepare_runs(read_table(spark, folder, "batch_runs"), columns or None)


def prepared_lines(spark: SparkSession, folder: str) -> DataFrame:
    return production.prepare_lines(read_table(spark, folder, "prod_lines"))


def prepared_food_products(spark: SparkSession, folder: str) -> DataFrame:
    return production.prepare_food_products(read_table(spark, folder, "food_products"))


def run_star_join(spark: SparkSession, folder: str) -> DataFrame:
    return production.star_join(prepared_runs(spark, folder, "RunID", "LineID", "UnitsProduced"), prepared_lines(spark, folder))


def run_units_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return production.units_by_line(prepared_runs(spark, folder, "LineID", "UnitsProduced"), prepared_lines(spark, folder))


def run_units_by_plant(spark: SparkSession, folder: str) -> DataFrame:
    return production.units_by_plant(prepared_runs(spark, folder, "LineID", "UnitsProduced"), prepared_lines(spark, folder))


def run_defect_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return production.defect_rate_by_category(
        prepared_runs(spark, folder, "ProductID", "DefectRatePct"), prepared_food_products(spark, folder)
    )


def run_weighted_defect_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return production.weighted_defect_rate_by_category(
        prepared_runs(spark, folder, "ProductID", "UnitsProduced", "DefectUnits"), prepared_food_products(spark, folder)
    )


def run_defect_rate_by_shift(spark: SparkSession, folder: str) -> DataFrame:
    runs = prepared_runs(spark, folder, "ShiftName", "UnitsProduced", "DefectUnits", "DefectRatePct")
    return production.defect_rate_by_shift(runs)


def run_downtime_by_shift(spark: SparkSession, folder: str) -> DataFrame:
    return production.downtime_by_shift(prepared_runs(spark, folder, "ShiftName", "DowntimeMinutes"))


def run_downtime_by_line_and_shift(spark: SparkSession, folder: str) -> DataFrame:
    return production.downtime_by_line_and_shift(
        prepared_runs(spark, folder, "LineID", "ShiftName", "DowntimeMinutes"), prepared_lines(spark, folder)
    )


def run_round_measure(spark: SparkSession, folder: str) -> DataFrame:
    return production.round_measure(prepared_runs(spark, folder, "RunID", "DowntimeMinutes", "UnitsProduced"))


def run_format_measure(spark: SparkSession, folder: str) -> DataFrame:
    units = production.units_by_line(prepared_runs(spark, folder, "LineID", "UnitsProduced"), prepared_lines(spark, folder))
    return production.format_units(units)


def run_production_insights(spark: SparkSession, folder: str) -> DataFrame:
    """The three-line summary, written as one CSV file (header Metric,Value,Detail)
    in a fresh run folder and returned as read back."""
    runs = prepared_runs(
        spark, folder, "LineID", "ProductID", "ShiftName", "UnitsProduced", "DowntimeMinutes", "DefectRatePct"
    )
    insights = production.production_insights(
        production.units_by_line(runs, prepared_lines(spark, folder)),
        production.defect_rate_by_category(runs, prepared_food_products(spark, folder)),
        production.downtime_by_shift(runs),
    )
    path = new_run_folder(spark, "insights")
    write_csv(insights, path, single_file=True)
    return read_csv(spark, path, production.INSIGHTS_SCHEMA, tokens=())


def run_fill_missing_downtime(spark: SparkSession, folder: str) -> DataFrame:
    return production.fill_missing_downtime(read_table(spark, folder, "batch_runs"))


def run_derive_defect_rate(spark: SparkSession, folder: str) -> DataFrame:
    return production.derive_defect_rate(read_table(spark, folder, "batch_runs"))


def run_conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw run lines shaped as the production fact, without cleaning."""
    raw = read_table(spark, folder, "batch_runs").dropDuplicates(["src_file", "src_line"])
    return production.conform_runs(raw, carry=("src_file", "src_line"))


# ------------------------------------------------ results restated as DuckDB SQL

_RUNS = q.prepared_runs()
_LINES = q.prepared_lines()
_PRODUCTS = q.prepared_food_products()

STAR_JOIN_SQL = f"""
SELECT r.RunID, l.LineName, r.UnitsProduced FROM {_RUNS} r JOIN {_LINES} l USING (LineID)
"""

UNITS_BY_LINE_SQL = f"""
SELECT l.LineName, CAST(SUM(r.UnitsProduced) AS BIGINT) AS UnitsProduced
FROM {_RUNS} r JOIN {_LINES} l USING (LineID)
GROUP BY l.LineName ORDER BY UnitsProduced DESC NULLS LAST, LineName
"""

UNITS_BY_PLANT_SQL = f"""
SELECT l.Plant, COUNT(*) AS runs, CAST(SUM(r.UnitsProduced) AS BIGINT) AS UnitsProduced
FROM {_RUNS} r JOIN {_LINES} l USING (LineID)
GROUP BY l.Plant ORDER BY UnitsProduced DESC NULLS LAST, Plant
"""

DEFECT_RATE_BY_CATEGORY_SQL = f"""
SELECT Category, round(avg_rate * 100) / 100 AS AvgDefectRatePct FROM (
  SELECT p.Category,
         CAST(SUM(CAST(r.DefectRatePct AS DECIMAL(30,6))) AS DOUBLE) / COUNT(r.DefectRatePct) AS avg_rate
  FROM {_RUNS} r JOIN {_PRODUCTS} p USING (ProductID) GROUP BY p.Category)
ORDER BY AvgDefectRatePct DESC NULLS LAST, Category
"""

WEIGHTED_DEFECT_RATE_BY_CATEGORY_SQL = f"""
SELECT Category, units, defects,
       CASE WHEN units <> 0 THEN CAST(defects AS DOUBLE) / units * 100 END AS DefectRatePct
FROM (SELECT p.Category, CAST(SUM(r.UnitsProduced) AS BIGINT) AS units,
             CAST(SUM(r.DefectUnits) AS BIGINT) AS defects
      FROM {_RUNS} r JOIN {_PRODUCTS} p USING (ProductID)
      WHERE r.UnitsProduced IS NOT NULL AND r.DefectUnits IS NOT NULL
      GROUP BY p.Category)
"""

DOWNTIME_BY_SHIFT_SQL = f"""
SELECT ShiftName, CAST(SUM(CAST(DowntimeMinutes AS DECIMAL(30,6))) AS DOUBLE) AS TotalDowntimeMinutes
FROM {_RUNS} r GROUP BY ShiftName ORDER BY TotalDowntimeMinutes DESC NULLS LAST, ShiftName NULLS LAST
"""

DOWNTIME_BY_LINE_AND_SHIFT_SQL = f"""
SELECT l.LineName, r.ShiftName, COUNT(*) AS runs,
       CAST(SUM(CAST(r.DowntimeMinutes AS DECIMAL(30,6))) AS DOUBLE) AS TotalDowntimeMinutes
FROM {_RUNS} r JOIN {_LINES} l USING (LineID) GROUP BY l.LineName, r.ShiftName
"""

ROUND_MEASURE_SQL = f"""
SELECT RunID, ratio, round(ratio * 100) / 100 AS half_away, round_even(ratio * 100, 0) / 100 AS half_even
FROM (SELECT RunID, CASE WHEN UnitsProduced <> 0 THEN DowntimeMinutes / UnitsProduced END AS ratio
      FROM {_RUNS} r)
"""

FILL_MISSING_DOWNTIME_SQL = f"""
SELECT DISTINCT src_file, src_line, run_id, COALESCE({q.number('downtime_minutes')}, 0.0) AS DowntimeMinutes
FROM batch_runs
"""

DERIVE_DEFECT_RATE_SQL = f"""
SELECT src_file, src_line, run_id,
       CASE WHEN u <> 0 THEN CAST(d AS DOUBLE) / u * 100 END AS DefectRatePct
FROM (SELECT DISTINCT src_file, src_line, run_id,
             CAST(round_even({q.number('units_produced')}, 0) AS INTEGER) AS u,
             CAST(round_even({q.number('defect_units')}, 0) AS INTEGER) AS d FROM batch_runs)
"""

DEFECT_RATE_BY_SHIFT_SQL = f"""
SELECT ShiftName, runs, units, defects,
       CASE WHEN units <> 0 THEN CAST(defects AS DOUBLE) / units * 100 END AS WeightedDefectRatePct,
       MeanDefectRatePct
FROM (SELECT ShiftName, COUNT(*) AS runs,
             CAST(SUM(CASE WHEN UnitsProduced IS NOT NULL AND DefectUnits IS NOT NULL THEN UnitsProduced END) AS BIGINT) AS units,
             CAST(SUM(CASE WHEN UnitsProduced IS NOT NULL AND DefectUnits IS NOT NULL THEN DefectUnits END) AS BIGINT) AS defects,
             CAST(SUM(CAST(DefectRatePct AS DECIMAL(30,6))) AS DOUBLE) / COUNT(DefectRatePct) AS MeanDefectRatePct
      FROM {_RUNS} r GROUP BY ShiftName)
"""

CONFORM_TO_SCHEMA_SQL = f"""
SELECT DISTINCT src_file, src_line, run_id AS RunID, {q.date('run_date')} AS RunDate,
       line_id AS LineID, product_id AS ProductID, {q.nullify('shift_name')} AS ShiftName,
       CAST(round_even({q.number('units_produced')}, 0) AS INTEGER) AS UnitsProduced,
       CAST(round_even({q.number('defect_units')}, 0) AS INTEGER) AS DefectUnits,
       {q.number('downtime_minutes')} AS DowntimeMinutes,
       {q.number('defect_rate_pct')} AS DefectRatePct
FROM batch_runs
"""
