"""Questions asked of the deliveries before and after a load: customer retention, the data
behind any chart, and the values that loading cannot read."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from starmart.functions.dates import parse_date
from starmart.functions.numbers import parse_number
from starmart.functions.text import is_missing
from starmart.plans import production, sales
from starmart.sources.tables import read_table


def customer_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that buys again, by months since the first purchase.

    Sales shrink to one row per customer and month before anything else, so a customer with
    very many sales weighs no more than others.
    """
    months = facts.where("SaleDate is not null and CustomerID is not null").select(
        "CustomerID", F.trunc("SaleDate", "month").alias("month")
    )
    active = months.distinct().join(customers.select("CustomerID"), "CustomerID", "left_semi")
    first = F.min("month").over(Window.partitionBy("CustomerID"))
    counts = (
        active.withColumn("first", first)
        .groupBy("first", F.months_between("month", "first").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every customer of a cohort buys in its first month, so that month counts the cohort.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_customers", everyone).select(
        F.date_format("first", "yyyy-MM").alias("cohort"),
        "months_since",
        "active_customers",
        "cohort_customers",
        (F.col("active_customers") / F.col("cohort_customers") * 100).alias("retention_pct"),
    )


def chart_data(df: DataFrame, x: str, y: str) -> DataFrame:
    """Mean of the numeric column ``y`` for each value of ``x``: the data of a bar or line chart.

    ``x`` becomes text, whole numbers without a decimal point.  Rows without an ``x`` drop out;
    an ``x`` without any ``y`` keeps a null.
    """
    label = F.col(x).cast("string")
    if isinstance(df.schema[x].dataType, (DoubleType, FloatType, DecimalType)):
        whole = F.col(x).try_cast("decimal(38,0)")
        label = F.when(whole == F.col(x), whole.cast("string")).otherwise(label)
    value = F.col(y).cast("double")
    means = df.where(F.col(x).isNotNull()).groupBy(label.alias("x")).agg(F.avg(F.when(~F.isnan(value), value)).alias("y"))
    return means.select(F.lit(x).alias("x_column"), F.lit(y).alias("y_column"), "x", "y")


def unreadable_values(df: DataFrame, table: str, readers: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """Per text column, how many present cells its reader turns into null, and the commonest.

    Only unreadable texts are told apart while counting, so readable columns stay small however
    many different values they hold.
    """
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            (~is_missing(c)).cast("bigint").alias("present"),
            F.when(~is_missing(c) & read(c).isNull(), F.col(c)).alias("text"),
        )
        for c, read in readers.items()
    ]
    texts = (
        df.select(F.explode(F.array(*cells)).alias("cell"))
        .groupBy("cell.column_name", "cell.text")
        .agg(F.sum("cell.present").alias("n"))
    )
    columns = df.sparkSession.createDataFrame([(c,) for c in readers], "column_name string")
    bad = F.col("text").isNotNull()
    commonest = F.min(F.when(bad, F.struct((-F.col("n")).alias("order"), "text")))
    return (
        columns.join(texts, "column_name", "left")
        .groupBy("column_name")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("present"),
            F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("unreadable"),
            commonest.alias("first"),
        )
        .select(F.lit(table).alias("table_name"), "column_name", "present", "unreadable", F.col("first.text").alias("commonest"))
    )


# How the load jobs read the text columns of each delivered table.
LOADED_COLUMNS = {
    "shoppers": {"join_date": parse_date},
    "goods": {"unit_price": parse_number},
    "receipts": {"sale_date": parse_date, "sale_amount": parse_number},
    "food_products": {"batch_size_kg": parse_number},
    "batch_runs": {
        "run_date": parse_date,
        "units_produced": parse_number,
        "defect_units": parse_number,
        "downtime_minutes": parse_number,
        "defect_rate_pct": parse_number,
    },
}


def run_customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    facts = sales.prepare_receipts(read_table(spark, folder, "receipts"), ("SaleDate", "CustomerID"))
    shoppers = read_table(spark, folder, "shoppers")
    return customer_retention(facts, shoppers.select(F.col("customer_id").alias("CustomerID")))


def run_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """Three charts of the prepared sales and three of the prepared production runs."""
    facts = sales.prepare_receipts(read_table(spark, folder, "receipts"))
    runs = production.prepare_runs(read_table(spark, folder, "batch_runs"))
    charts = [
        chart_data(facts, "StoreID", "SaleAmount"),
        chart_data(facts, "CampaignID", "SaleAmount"),
        chart_data(facts, "SaleDate", "SaleAmount"),
        chart_data(runs, "ShiftName", "DowntimeMinutes"),
        chart_data(runs, "LineID", "UnitsProduced"),
        chart_data(runs, "RunDate", "DefectRatePct"),
    ]
    return reduce(DataFrame.unionByName, charts)


def run_unreadable_value_report(spark: SparkSession, folder: str) -> DataFrame:
    reports = [unreadable_values(read_table(spark, folder, t), t, readers) for t, readers in LOADED_COLUMNS.items()]
    return reduce(DataFrame.unionByName, reports)
