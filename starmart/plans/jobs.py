"""End-to-end report jobs.

* :func:`sales_report_job`: raw sales files to the region and category reports
  (written as CSV) and the table of dataset shapes.
* :func:`extended_sales_report_job`: adds the top customers (exported as one CSV
  file) and the revenue concentration of the top five.
* :func:`production_report_job`: the loaded production star to the line,
  category and shift reports and the exported three-line insight summary.

The raw sale amounts are parsed once: the parsed sales are summed per
(customer, product) pair, the pairs are stored in the shared folder, and every report reads them.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import exact_parts, parts_value, sum_parts
from starmart.operators.aggregates import sort_desc, top_n
from starmart.operators.dedupe import keep_first
from starmart.plans import production, sales
from starmart.plans.loads import (
    load_production_star,
    load_sales_with_quarantine,
    load_with_quarantine,
    new_star_database,
    prepare_production_tables,
    prepare_sales_tables,
)
from starmart.plans.warehouse import create_star, qualified, stage
from starmart.plans.workspace import new_run_folder
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.tables import ARRIVAL_ORDER, RAW_SCHEMAS, read_table

log = logging.getLogger(__name__)


def _sales_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in ("shoppers", "goods", "receipts")}


def _report_inputs(
    spark: SparkSession, raw: dict[str, DataFrame], deduped: bool
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What the sales reports share: totals per (customer, product) pair, customers, products and
    the dataset shapes.

    Each raw table is read once; its rows are stored in the shared folder with the columns that the reports
    need, and the sales already summed.  ``deduped`` keeps the first row per customer.
    """
    shoppers, goods, receipts = raw["shoppers"], raw["goods"], raw["receipts"]
    amounts = sales.sale_amounts(receipts).groupBy("customer_id", "product_id")
    pairs = amounts.agg(sum_parts("amount").alias("amount"), F.count(F.lit(1)).alias("rows"))
    pairs = stage(pairs, new_run_folder(spark, "pair_totals"))
    delivered = shoppers.select("customer_id", "name", "region", *ARRIVAL_ORDER)
    customers = stage(delivered, new_run_folder(spark, "report_customers"))
    products = stage(goods.select("product_id", "category"), new_run_folder(spark, "report_products"))
    shapes = [
        ("customers", customers.count(), len(shoppers.columns)),
        ("products", products.count(), len(goods.columns)),
        ("sales", pairs.agg(F.sum("rows")).first()[0] or 0, len(receipts.columns)),
    ]
    if deduped:
        customers = keep_first(customers, "customer_id")
    return pairs, customers, products, spark.createDataFrame(shapes, "dataset string, rows bigint, columns int")


def _write_region_and_category(pairs: DataFrame, customers: DataFrame, products: DataFrame, out_dir: str) -> dict[str, str]:
    paths = {"region": f"{out_dir}/sales_by_region", "category": f"{out_dir}/sales_by_category"}
    write_csv(sort_desc(sales.region_totals(pairs, customers), "SaleAmount", ["Region"]), paths["region"])
    write_csv(sort_desc(sales.category_totals(pairs, products), "SaleAmount", ["Category"]), paths["category"])
    return paths


def _write_top_customers(spark: SparkSession, pairs: DataFrame, customers: DataFrame, out_dir: str, n: int) -> tuple[DataFrame, str]:
    """Export the ``n`` leading customer names; returns the totals of all names and the path."""
    names = stage(sales.name_totals(pairs, customers), new_run_folder(spark, "name_totals"))
    write_csv(top_n(names, "SaleAmount", ["Name"], n).drop("amount"), f"{out_dir}/top_customers", single_file=True)
    return names, f"{out_dir}/top_customers"


def sales_report_job(
    spark: SparkSession, folder: str, out_dir: str, deduped: bool = False
) -> tuple[DataFrame, dict[str, str]]:
    """Write the region and category reports under ``out_dir`` and return the
    dataset shapes, plus the paths written.

    A customer delivered twice counts their sales twice, unless ``deduped`` is set.
    """
    pairs, customers, products, shapes = _report_inputs(spark, _sales_sources(spark, folder), deduped)
    return shapes, _write_region_and_category(pairs, customers, products, out_dir)


def extended_sales_report_job(
    spark: SparkSession, folder: str, out_dir: str, n: int = 5, deduped: bool = False
) -> tuple[DataFrame, dict[str, str]]:
    """As :func:`sales_report_job`, plus the top ``n`` customer names (exported as one
    CSV file with header Name,SaleAmount) and their revenue share, which is logged
    with the dataset shapes.  Returns the top customers and the paths written."""
    pairs, customers, products, shapes = _report_inputs(spark, _sales_sources(spark, folder), deduped)
    paths = _write_region_and_category(pairs, customers, products, out_dir)
    names, paths["top_customers"] = _write_top_customers(spark, pairs, customers, out_dir, n)
    log.info(
        "dataset shapes %s; top %d customers hold %.2f%% of revenue",
        [tuple(r) for r in shapes.collect()],
        n,
        sales.concentration(names, n).first()["share_pct"],
    )
    return spark.read.schema("Name string, SaleAmount double").option("header", "true").option(
        "escape", '"'
    ).csv(paths["top_customers"]), paths


def _production_reports(spark: SparkSession, db: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Units per line, defect rate per category and downtime per shift from a loaded production star."""
    runs, lines, products = (spark.table(qualified(db, t)) for t in ("fact_production_runs", "dim_lines", "dim_products"))
    return (
        production.units_by_line(runs, lines),
        production.defect_rate_by_category(runs, products),
        production.downtime_by_shift(runs),
    )


def production_report_job(spark: SparkSession, db: str, out_dir: str) -> tuple[DataFrame, str]:
    """Read the warehouse tables, compute the three reports and export the insight
    summary as one CSV file with header Metric,Value,Detail."""
    insights = production.production_insights(*_production_reports(spark, db))
    path = f"{out_dir}/food_insights_summary"
    write_csv(insights, path, single_file=True)
    return insights, path


def production_csv_to_report_job(spark: SparkSession, csv_dir: str, db: str, out_dir: str) -> tuple[DataFrame, str]:
    """From delivered production CSV files to the production reports, by way of a loaded star.

    ``csv_dir`` holds one folder of files per raw table, read as by :func:`sales_csv_to_report_job`.  Runs of
    unknown lines or products are set aside in ``quarantined_runs`` and count in no report.
    Returns one row per report ('line', 'category', 'shift') and label, and the path of the exported insight summary.
    """
    raw = _delivered(spark, csv_dir, "prod_lines", "food_products", "batch_runs")
    create_star(spark, db, production.PRODUCTION_STAR)
    prepared = prepare_production_tables(spark, raw)
    load_with_quarantine(spark, db, prepared, production.PRODUCTION_STAR, production.QUARANTINED_RUNS)
    reports = zip(("line", "category", "shift"), _production_reports(spark, db))
    stacked = [
        df.select(F.lit(name).alias("report"), F.col(df.columns[0]).alias("label"), F.col(df.columns[1]).cast("double").alias("value"))
        for name, df in reports
    ]
    summary = stage(reduce(DataFrame.unionByName, stacked), new_run_folder(spark, "production_reports"))
    return summary, production_report_job(spark, db, out_dir)[1]


def _delivered(spark: SparkSession, csv_dir: str, *tables: str) -> dict[str, DataFrame]:
    """Raw tables from one folder of CSV files each."""
    return {t: read_csv(spark, f"{csv_dir}/{t}", RAW_SCHEMAS[t]) for t in tables}


def raw_sales_csv_report_job(spark: SparkSession, csv_dir: str, out_dir: str, n: int = 5) -> tuple[DataFrame, dict[str, str]]:
    """Sales reports straight from delivered CSV files, before any warehouse exists.

    ``csv_dir`` holds one folder of files per raw table; columns are found by header name.
    Every line counts, repeats included.  Writes the reports as
    :func:`extended_sales_report_job` does and returns them as rows of report, label and value, with
    a summary of the top ``n`` names' share of revenue and of the lines read; also the paths written.
    """
    pairs, customers, products, shapes = _report_inputs(spark, _delivered(spark, csv_dir, "shoppers", "goods", "receipts"), False)
    paths = _write_region_and_category(pairs, customers, products, out_dir)
    names, paths["top_customers"] = _write_top_customers(spark, pairs, customers, out_dir, n)
    row = lambda report, label, value: (F.lit(report).alias("report"), label.alias("label"), F.col(value).cast("double").alias("value"))
    reports = [
        sales.region_totals(pairs, customers).select(*row("region", F.col("Region"), "SaleAmount")),
        sales.category_totals(pairs, products).select(*row("category", F.col("Category"), "SaleAmount")),
        top_n(names, "SaleAmount", ["Name"], n).select(*row("customer", F.col("Name"), "SaleAmount")),
        sales.concentration(names, n).select(*row("summary", F.lit(f"top {n} share"), "share_pct")),
        shapes.select(*row("summary", F.col("dataset"), "rows")),
    ]
    return reduce(DataFrame.unionByName, reports), paths


def stored_sales_reports(spark: SparkSession, db: str, n: int = 5) -> DataFrame:
    """Sales per region, category, price tier, quarter, store and leading customer name.

    Reads a loaded extended star.  Sales are summed per key before a dimension is joined; reports
    that share a key share its totals.
    """
    fact = spark.table(qualified(db, "fact_sales"))
    amount = sum_parts(exact_parts("SaleAmount"))
    totals = {
        key: fact.groupBy(key).agg(F.count(F.lit(1)).alias("sales"), amount.alias("amount"))
        for key in ("CustomerID", "ProductID", "StoreID")
    }
    quarters = fact.groupBy("sale_year", "sale_quarter").agg(F.count(F.lit(1)).alias("sales"), amount.alias("amount"))
    customers = totals["CustomerID"].join(spark.table(qualified(db, "dim_customers")), "CustomerID")
    products = totals["ProductID"].join(spark.table(qualified(db, "dim_products")), "ProductID")

    def report(name: str, per_key: DataFrame, label: Column) -> DataFrame:
        labelled = per_key.select(label.cast("string").alias("label"), "sales", "amount").where("label is not null")
        return labelled.groupBy(F.lit(name).alias("report"), "label").agg(
            F.sum("sales").alias("sales"), F.coalesce(parts_value(sum_parts("amount")), F.lit(0.0)).alias("SaleAmount")
        )

    reports = [
        report("region", customers, F.col("Region")),
        report("category", products, F.col("Category")),
        report("price_tier", products, F.col("price_tier")),
        report("quarter", quarters, F.concat("sale_year", F.lit("-"), "sale_quarter")),
        report("store", totals["StoreID"], F.col("StoreID")),
        top_n(report("customer", customers, F.col("Name")), "SaleAmount", ["label"], n),
    ]
    return reduce(DataFrame.unionByName, reports)


def sales_csv_to_report_job(spark: SparkSession, csv_dir: str, db: str) -> DataFrame:
    """From delivered CSV files to the sales reports, by way of a loaded extended star.

    ``csv_dir`` holds one folder of files per raw table.  Columns are found by header name, and
    a file that lacks one stops the job before anything is loaded.  Sales of unknown
    customers or products are set aside in ``quarantined_sales``.
    """
    raw = _delivered(spark, csv_dir, "shoppers", "goods", "receipts")
    create_star(spark, db, sales.EXTENDED_SALES_STAR)
    load_sales_with_quarantine(spark, db, prepare_sales_tables(spark, raw, extended=True), sales.EXTENDED_SALES_STAR)
    return stored_sales_reports(spark, db)


def run_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    shapes, _ = sales_report_job(spark, folder, new_run_folder(spark, "sales_reports"))
    return shapes


def run_extended_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    top, _ = extended_sales_report_job(spark, folder, new_run_folder(spark, "extended_reports"))
    return top


def run_production_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the production star from the raw tables, then run the report job on it."""
    db = new_star_database(spark, "production_reports")
    create_star(spark, db, production.PRODUCTION_STAR)
    load_production_star(spark, folder, db)
    insights, path = production_report_job(spark, db, new_run_folder(spark, "production_reports"))
    return spark.read.schema(production.INSIGHTS_SCHEMA).option("header", "true").option(
        "escape", '"'
    ).csv(path)


def warehouse_units_by_line(spark: SparkSession, db: str) -> DataFrame:
    """Units per line as SQL text over the stored production tables: the catalog
    resolves the tables, Catalyst plans the join and aggregation as for any
    DataFrame (the small line table is broadcast by size)."""
    return spark.sql(
        f"""
        SELECT l.LineName, CAST(SUM(r.UnitsProduced) AS BIGINT) AS UnitsProduced
        FROM {qualified(db, "fact_production_runs")} r
        JOIN {qualified(db, "dim_lines")} l ON r.LineID = l.LineID
        GROUP BY l.LineName
        ORDER BY UnitsProduced DESC NULLS LAST, l.LineName
        """
    )


def run_warehouse_units_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Load the production star from the raw tables, then query it with SQL."""
    db = new_star_database(spark, "warehouse_sql")
    create_star(spark, db, production.PRODUCTION_STAR)
    load_production_star(spark, folder, db)
    return warehouse_units_by_line(spark, db)


def downtime_by_shift_sql(runs: DataFrame) -> DataFrame:
    """Downtime per shift as SQL over a DataFrame passed in as a relation."""
    return runs.sparkSession.sql(
        """
        SELECT ShiftName,
               CAST(SUM(CAST(DowntimeMinutes AS DECIMAL(30,6))) AS DOUBLE) AS TotalDowntimeMinutes
        FROM {runs}
        GROUP BY ShiftName
        ORDER BY TotalDowntimeMinutes DESC NULLS LAST, ShiftName NULLS LAST
        """,
        runs=runs,
    )


def run_downtime_by_shift_sql(spark: SparkSession, folder: str) -> DataFrame:
    runs = production.prepare_runs(read_table(spark, folder, "batch_runs"), ("ShiftName", "DowntimeMinutes"))
    return downtime_by_shift_sql(runs)
