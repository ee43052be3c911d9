"""How well the production lines use their hours, and whether defect rates stand out.

A run's hours come from the clock readings of the line, which arrive separately from the run
itself.  Runs and readings are joined on the run id, which is unique on both sides, and summed
per line before any line attribute is looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import year_month
from starmart.functions.text import strip_space
from starmart.operators.aggregates import exact_total
from starmart.operators.dedupe import keep_first
from starmart.plans import production
from starmart.sources.tables import read_table

CLOCK_FORMATS = ("yyyy-M-d H:mm:ss", "M/d/yyyy H:mm")
ALARM_MARGIN = 1e-6  # keeps rounding noise from raising an alarm


def clock_seconds(c: Column | str) -> Column:
    """Clock text as seconds since 1970 in local time; null without a readable date and time.

    No time zone is applied, so a run through a clock change keeps the hours as written.
    """
    text = strip_space(c)
    moment = F.coalesce(
        *[
            F.when(F.try_to_timestamp(text, F.lit(f)).isNotNull(), F.to_timestamp_ntz(text, F.lit(f)))
            for f in CLOCK_FORMATS
        ]
    )
    days = F.unix_date(moment.cast("date")).cast("bigint")
    return days * 86400 + F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)


def timed_runs(runs: DataFrame, run_clock: DataFrame) -> DataFrame:
    """Prepared runs with ``seconds`` from their first clock reading.

    ``seconds`` is null unless the run has a unit count and ended after it started.
    """
    first = keep_first(run_clock, "run_id")
    times = first.select(
        F.col("run_id").alias("RunID"),
        (clock_seconds("ended_at") - clock_seconds("started_at")).alias("_seconds"),
    )
    measured = F.col("UnitsProduced").isNotNull() & (F.col("_seconds") > 0)
    return runs.join(times, "RunID", "left").withColumn("seconds", F.when(measured, F.col("_seconds"))).drop("_seconds")


def capacity_utilization(timed: DataFrame, lines: DataFrame) -> DataFrame:
    """Units per line as a percentage of its rated capacity over the hours it ran.

    Lines without runs are listed with zeros.  Runs without measured hours are only counted.
    """
    measured = F.col("seconds").isNotNull()
    sums = timed.groupBy("LineID").agg(
        F.count_if(measured).alias("measured"),
        F.count_if(~measured).alias("unmeasured"),
        F.sum(F.when(measured, F.col("UnitsProduced"))).alias("units"),
        F.sum("seconds").alias("seconds"),
    )
    hours = F.coalesce("seconds", F.lit(0)) / 3600
    possible = hours * F.col("CapacityUnitsPerHour")
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return lines.join(sums, "LineID", "left").select(
        "LineID",
        "LineName",
        F.coalesce("measured", F.lit(0)).cast("bigint").alias("measured_runs"),
        F.coalesce("unmeasured", F.lit(0)).cast("bigint").alias("unmeasured_runs"),
        units.alias("UnitsProduced"),
        hours.alias("run_hours"),
        F.when(possible != 0, units / possible * 100).alias("utilization_pct"),
    )


def line_effectiveness(timed: DataFrame, lines: DataFrame) -> DataFrame:
    """Availability, performance and quality per line and month, and their product.

    Only runs with measured hours, a date and a defect count take part.  A percentage whose
    divisor is not above zero is null, and so is the product then.
    """
    usable = timed.where("seconds is not null and RunDate is not null and DefectUnits is not null")
    sums = usable.groupBy("LineID", year_month("RunDate").alias("month")).agg(
        F.sum("UnitsProduced").alias("units"),
        F.sum("DefectUnits").alias("defects"),
        (F.sum("seconds") / 3600).alias("hours"),
        (exact_total("DowntimeMinutes") / 60).alias("down"),
    )
    up = F.col("hours") - F.col("down")

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole)

    availability = share(up, F.col("hours"))
    performance = share(F.col("units"), up * F.col("CapacityUnitsPerHour"))
    quality = share(F.col("units") - F.col("defects"), F.col("units"))
    return sums.join(lines, "LineID").select(
        "LineID",
        "month",
        "LineName",
        (availability * 100).alias("availability_pct"),
        (performance * 100).alias("performance_pct"),
        (quality * 100).alias("quality_pct"),
        (availability * performance * quality * 100).alias("effectiveness_pct"),
    )


def defect_alarms(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly mean defect rate per category against a three-sigma limit.

    The runs are aggregated once, per month.  The category's mean and deviation are then
    combined from the monthly figures, of which there are few.
    """
    rated = runs.where("RunDate is not null and DefectRatePct is not null")
    months = (
        rated.join(products.select("ProductID", "Category"), "ProductID")
        .groupBy("Category", year_month("RunDate").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("DefectRatePct").alias("mean"),
            F.var_pop("DefectRatePct").alias("variance"),
        )
    )
    category = Window.partitionBy("Category")
    n = F.sum("runs").over(category)
    centred = months.withColumns({"n": n, "centre": F.sum(F.col("runs") * F.col("mean")).over(category) / n})
    spread = F.sum(F.col("runs") * (F.col("variance") + F.pow(F.col("mean") - F.col("centre"), 2))).over(category)
    limit = F.when(
        F.col("n") > 1, F.col("centre") + 3 * F.sqrt(F.col("spread") / (F.col("n") - 1)) / F.sqrt("runs")
    )
    return centred.withColumn("spread", spread).withColumn("limit", limit).select(
        "Category",
        "month",
        "runs",
        F.col("mean").alias("AvgDefectRatePct"),
        F.col("centre").alias("centre_pct"),
        F.col("limit").alias("limit_pct"),
        F.coalesce(F.col("mean") > F.col("limit") + ALARM_MARGIN, F.lit(False)).alias("alarm"),
    )


def _timed(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    runs = production.prepare_runs(read_table(spark, folder, "batch_runs"), ("RunID", "LineID", "UnitsProduced", *columns))
    return timed_runs(runs, read_table(spark, folder, "run_clock"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return production.prepare_lines(read_table(spark, folder, "prod_lines"))


def run_capacity_utilization_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return capacity_utilization(_timed(spark, folder), _lines(spark, folder))


def run_line_effectiveness_by_month(spark: SparkSession, folder: str) -> DataFrame:
    timed = _timed(spark, folder, "RunDate", "DefectUnits", "DowntimeMinutes")
    return line_effectiveness(timed, _lines(spark, folder))


def run_defect_alarms_by_category(spark: SparkSession, folder: str) -> DataFrame:
    runs = production.prepare_runs(read_table(spark, folder, "batch_runs"), ("RunDate", "ProductID", "DefectRatePct"))
    return defect_alarms(runs, production.prepare_food_products(read_table(spark, folder, "food_products")))
