"""The food production star: lines, food products and production runs.

Runs are prepared from raw deliveries (first arrival per run id, shift text
cleaned, measures parsed, missing downtime filled with zero) and reported by
line, plant, category and shift.  The two dimensions are small and fixed in
size in practice, so Spark broadcasts them by its own size estimate; the joins
never shuffle the run table for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.measures import format_count, format_percent
from starmart.functions.numbers import (
    parse_number,
    round_half_away,
    round_half_even,
    to_int_half_even,
)
from starmart.functions.text import clean_label, null_if_missing
from starmart.operators.aggregates import exact_total, exact_mean, sort_desc
from starmart.operators.dedupe import keep_first
from starmart.plans.warehouse import StarSpec, TableSpec
from starmart.sources.tables import ARRIVAL_ORDER

DIM_LINES = TableSpec(
    "dim_lines",
    (
        ("LineID", "bigint"),
        ("LineName", "string"),
        ("Plant", "string"),
        ("CapacityUnitsPerHour", "int"),
    ),
)
DIM_FOOD_PRODUCTS = TableSpec(
    "dim_products",
    (
        ("ProductID", "bigint"),
        ("ProductName", "string"),
        ("Category", "string"),
        ("BatchSizeKg", "double"),
        ("ShelfLifeDays", "int"),
    ),
)
FACT_PRODUCTION_RUNS = TableSpec(
    "fact_production_runs",
    (
        ("RunID", "bigint"),
        ("RunDate", "date"),
        ("LineID", "bigint"),
        ("ProductID", "bigint"),
        ("ShiftName", "string"),
        ("UnitsProduced", "int"),
        ("DefectUnits", "int"),
        ("DowntimeMinutes", "double"),
        ("DefectRatePct", "double"),
    ),
    references={"LineID": "dim_lines.LineID", "ProductID": "dim_products.ProductID"},
    bucketed=True,
)
PRODUCTION_STAR = StarSpec((DIM_LINES, DIM_FOOD_PRODUCTS), FACT_PRODUCTION_RUNS)

# Runs kept out of the fact because a dimension lacks their line or product.
QUARANTINED_RUNS = TableSpec("quarantined_runs", (*FACT_PRODUCTION_RUNS.columns, ("reason", "string")))


# ---------------------------------------------------------------- preparation


def prepare_lines(prod_lines: DataFrame) -> DataFrame:
    """Line names and plants stripped and title-cased; one row per line."""
    return prod_lines.select(
        F.col("line_id").alias("LineID"),
        clean_label("line_name").alias("LineName"),
        clean_label("plant").alias("Plant"),
        F.col("capacity_units_per_hour").alias("CapacityUnitsPerHour"),
    )


def prepare_food_products(food_products: DataFrame) -> DataFrame:
    """Product names and categories cleaned, batch sizes parsed."""
    return food_products.select(
        F.col("product_id").alias("ProductID"),
        clean_label("product_name").alias("ProductName"),
        clean_label("category").alias("Category"),
        parse_number("batch_size_kg").alias("BatchSizeKg"),
        F.col("shelf_life_days").alias("ShelfLifeDays"),
    )


def conform_runs(batch_runs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw run lines in the fact's declared order and types, with no cleaning or
    dedupe: counts rounded half to even into integers, NaN never stored.  ``carry``
    names raw columns to keep in front (such as the line's provenance)."""
    return batch_runs.select(
        *carry,
        F.col("run_id").alias("RunID"),
        parse_date("run_date").alias("RunDate"),
        F.col("line_id").alias("LineID"),
        F.col("product_id").alias("ProductID"),
        null_if_missing("shift_name").alias("ShiftName"),
        to_int_half_even(parse_number("units_produced")).alias("UnitsProduced"),
        to_int_half_even(parse_number("defect_units")).alias("DefectUnits"),
        parse_number("downtime_minutes").alias("DowntimeMinutes"),
        parse_number("defect_rate_pct").alias("DefectRatePct"),
    )


# Fact columns of a prepared run and the raw column each is computed from.
RUN_SOURCES = {
    "RunID": "run_id",
    "RunDate": "run_date",
    "LineID": "line_id",
    "ProductID": "product_id",
    "ShiftName": "shift_name",
    "UnitsProduced": "units_produced",
    "DefectUnits": "defect_units",
    "DowntimeMinutes": "downtime_minutes",
    "DefectRatePct": "defect_rate_pct",
}


def _run_expression(column: str):
    raw = RUN_SOURCES[column]
    if column == "RunDate":
        return parse_date(raw)
    if column == "ShiftName":
        return clean_label(raw)
    if column in ("UnitsProduced", "DefectUnits"):
        return to_int_half_even(parse_number(raw))
    if column == "DowntimeMinutes":
        return F.coalesce(parse_number(raw), F.lit(0.0))
    if column == "DefectRatePct":
        return parse_number(raw)
    return F.col(raw)


def runs_from_raw(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Shape raw run lines as prepared fact rows (no dedupe)."""
    return raw.select(*[_run_expression(c).alias(c) for c in (columns or RUN_SOURCES)])


def prepare_runs(batch_runs: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per run id from its first arrival, cleaned and parsed.

    ``columns`` picks a subset of the fact columns; only their raw sources, the
    key and the arrival order are read.
    """
    wanted = list(columns or RUN_SOURCES)
    raw = ["run_id"] + [RUN_SOURCES[c] for c in wanted if c != "RunID"]
    first = keep_first(batch_runs.select(*raw, *ARRIVAL_ORDER), "run_id")
    return runs_from_raw(first, tuple(wanted))


def fill_missing_downtime(batch_runs: DataFrame) -> DataFrame:
    """Each distinct raw line with its downtime as a number, 0.0 when missing."""
    lines = batch_runs.select("src_file", "src_line", "run_id", "downtime_minutes").dropDuplicates(
        ["src_file", "src_line"]
    )
    return lines.select(
        "src_file",
        "src_line",
        "run_id",
        F.coalesce(parse_number("downtime_minutes"), F.lit(0.0)).alias("DowntimeMinutes"),
    )


def derive_defect_rate(batch_runs: DataFrame) -> DataFrame:
    """Each distinct raw line's defect percentage from its own unit counts.

    defects / units * 100, unrounded; null when units is 0 or a count is missing.
    """
    lines = batch_runs.select("src_file", "src_line", "run_id", "units_produced", "defect_units")
    lines = lines.dropDuplicates(["src_file", "src_line"])
    units = to_int_half_even(parse_number("units_produced"))
    defects = to_int_half_even(parse_number("defect_units"))
    rate = F.when(units != 0, defects.cast("double") / units.cast("double") * 100.0)
    return lines.select("src_file", "src_line", "run_id", rate.alias("DefectRatePct"))


# -------------------------------------------------------------------- reports


def star_join(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs with their line name; runs without a known line drop out."""
    return runs.join(lines.select("LineID", "LineName"), "LineID", "inner").select(
        "RunID", "LineName", "UnitsProduced"
    )


def units_by_line(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Units produced per line name, largest first (nulls last), ties by name."""
    totals = (
        runs.join(lines.select("LineID", "LineName"), "LineID", "inner")
        .groupBy("LineName")
        .agg(F.sum("UnitsProduced").cast("bigint").alias("UnitsProduced"))
    )
    return sort_desc(totals, "UnitsProduced", ["LineName"])


def units_by_plant(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs and units produced per plant, largest first, ties by plant."""
    totals = (
        runs.join(lines.select("LineID", "Plant"), "LineID", "inner")
        .groupBy("Plant")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("UnitsProduced").cast("bigint").alias("UnitsProduced"),
        )
    )
    return sort_desc(totals, "UnitsProduced", ["Plant"])


def defect_rate_by_category(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Unweighted mean of the run defect rates per category, rounded to two places
    with halves away from zero; sorted on the rounded value."""
    means = (
        runs.join(products.select("ProductID", "Category"), "ProductID", "inner")
        .groupBy("Category")
        .agg(exact_mean("DefectRatePct").alias("_mean"))
        .select("Category", round_half_away("_mean").alias("AvgDefectRatePct"))
    )
    return sort_desc(means, "AvgDefectRatePct", ["Category"])


def weighted_defect_rate_by_category(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Total defects over total units per category (runs with both counts only)."""
    counted = runs.where(F.col("UnitsProduced").isNotNull() & F.col("DefectUnits").isNotNull())
    sums = (
        counted.join(products.select("ProductID", "Category"), "ProductID", "inner")
        .groupBy("Category")
        .agg(
            F.sum("UnitsProduced").cast("bigint").alias("units"),
            F.sum("DefectUnits").cast("bigint").alias("defects"),
        )
    )
    return sums.withColumn(
        "DefectRatePct",
        F.when(F.col("units") != 0, F.col("defects") / F.col("units") * 100.0),
    )


def defect_rate_by_shift(runs: DataFrame) -> DataFrame:
    """Per shift: runs, units and defects, the unit-weighted defect percentage
    (defects / units * 100, runs with both counts only) and the unweighted mean of
    the source rates, side by side."""
    counted = F.col("UnitsProduced").isNotNull() & F.col("DefectUnits").isNotNull()
    sums = runs.groupBy("ShiftName").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.when(counted, F.col("UnitsProduced"))).cast("bigint").alias("units"),
        F.sum(F.when(counted, F.col("DefectUnits"))).cast("bigint").alias("defects"),
        exact_mean("DefectRatePct").alias("MeanDefectRatePct"),
    )
    return sums.select(
        "ShiftName",
        "runs",
        "units",
        "defects",
        F.when(F.col("units") != 0, F.col("defects") / F.col("units") * 100.0).alias(
            "WeightedDefectRatePct"
        ),
        "MeanDefectRatePct",
    )


def downtime_by_shift(runs: DataFrame) -> DataFrame:
    """Downtime minutes per shift (null shift is its own group), largest first."""
    totals = runs.groupBy("ShiftName").agg(
        exact_total("DowntimeMinutes").alias("TotalDowntimeMinutes")
    )
    return sort_desc(totals, "TotalDowntimeMinutes", ["ShiftName"])


def downtime_by_line_and_shift(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs and downtime minutes per (line name, shift)."""
    return (
        runs.join(lines.select("LineID", "LineName"), "LineID", "inner")
        .groupBy("LineName", "ShiftName")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            exact_total("DowntimeMinutes").alias("TotalDowntimeMinutes"),
        )
    )


def round_measure(runs: DataFrame) -> DataFrame:
    """Downtime per produced unit, and that ratio rounded under both tie rules."""
    ratio = F.when(
        F.col("UnitsProduced") != 0, F.col("DowntimeMinutes") / F.col("UnitsProduced")
    )
    return runs.select("RunID", ratio.alias("ratio")).select(
        "RunID",
        "ratio",
        round_half_away("ratio").alias("half_away"),
        round_half_even("ratio").alias("half_even"),
    )


def format_units(units: DataFrame) -> DataFrame:
    """Per line: the unit total as text, '1,234,567 units'."""
    return units.select("LineName", format_count("UnitsProduced", "units").alias("Detail"))


INSIGHTS_SCHEMA = "Metric string, Value string, Detail string"


def production_insights(units: DataFrame, rates: DataFrame, downtime: DataFrame) -> DataFrame:
    """Three text lines naming the leader of each report.

    Each leader is the first row of its (already sorted) report; a report with no
    rows leaves its line out.
    """
    lines = [
        units.limit(1).select(
            F.lit(1).alias("_pos"),
            F.lit("Highest-volume line").alias("Metric"),
            F.col("LineName").alias("Value"),
            format_count("UnitsProduced", "units").alias("Detail"),
        ),
        rates.limit(1).select(
            F.lit(2).alias("_pos"),
            F.lit("Highest avg defect rate category").alias("Metric"),
            F.col("Category").alias("Value"),
            format_percent("AvgDefectRatePct").alias("Detail"),
        ),
        downtime.limit(1).select(
            F.lit(3).alias("_pos"),
            F.lit("Highest downtime shift").alias("Metric"),
            F.col("ShiftName").alias("Value"),
            format_count("TotalDowntimeMinutes", "minutes").alias("Detail"),
        ),
    ]
    out = lines[0].unionByName(lines[1]).unionByName(lines[2])
    return out.orderBy("_pos").select("Metric", "Value", "Detail")
