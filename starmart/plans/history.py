"""What changed after the first delivery: corrected sales and earlier customer details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date, year_month
from starmart.functions.numbers import exact_parts, minus_parts, parts_value, sum_parts
from starmart.operators.aggregates import exact_total
from starmart.functions.text import clean_label, null_if_missing
from starmart.operators.dedupe import keep_last
from starmart.plans import sales
from starmart.plans.loads import new_star_database
from starmart.plans.warehouse import TableSpec, conform, qualified, recreate_table, stage
from starmart.plans.workspace import new_run_folder
from starmart.sources.tables import ARRIVAL_ORDER, read_table

REPLACED_SALES = TableSpec("replaced_sales", sales.FACT_SALES.columns)

CUSTOMER_VERSIONS = TableSpec(
    "customer_versions",
    (
        ("CustomerKey", "bigint"),
        ("CustomerID", "bigint"),
        ("version", "int"),
        ("Name", "string"),
        ("Region", "string"),
        ("JoinDate", "date"),
        ("valid_from", "timestamp_ntz"),
        ("valid_to", "timestamp_ntz"),
    ),
)
VERSIONED_SALES = TableSpec("versioned_sales", (*sales.FACT_SALES.columns, ("CustomerKey", "bigint")))


def _fill(spark: SparkSession, db: str, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Create the table anew with these rows."""
    recreate_table(spark, db, spec)
    conform(rows, spec).write.insertInto(qualified(db, spec.name))
    return spark.table(qualified(db, spec.name))


# ------------------------------------------------------------ sales corrections


def apply_sales_corrections(spark: SparkSession, db: str, receipts: DataFrame) -> DataFrame:
    """Bring ``fact_sales`` to the last delivered row of each stored transaction.

    The rows that are replaced go to ``replaced_sales``, which must exist.  Returns the corrections:
    ``old`` and ``new`` hold the sale before and after.  Applying the same deliveries again
    corrects nothing.  Parquet tables cannot be updated in place, so a run with corrections
    rewrites the fact.  A job stopped between its two writes lists the replaced rows again when repeated.
    """
    fact = qualified(db, sales.FACT_SALES.name)
    columns = sales.FACT_SALES.column_names
    stored = spark.table(fact).select("TransactionID", F.struct(*columns).alias("old"))
    latest = sales.sales_from_raw(keep_last(receipts, "transaction_id"))
    latest = latest.select("TransactionID", F.struct(*columns).alias("new"))
    pairs = stored.join(latest, "TransactionID", "left").select("old", F.coalesce("new", "old").alias("new"))
    judged = stage(pairs, new_run_folder(spark, "judged_sales"))
    corrections = judged.where(~F.col("old").eqNullSafe(F.col("new")))
    if not corrections.isEmpty():
        corrections.select("old.*").write.insertInto(qualified(db, REPLACED_SALES.name))
        judged.select("new.*").write.insertInto(fact, overwrite=True)
    return corrections


def monthly_effect(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Revenue per month before and after corrections, and how many sales they changed.

    ``current`` holds the corrected sales.  The earlier totals are the current ones with every
    correction taken back, so the fact is read once and joined with nothing.
    """
    def part(df: DataFrame, sale: str, corrected: int, first: int, now: int) -> DataFrame:
        amount = F.col(f"{sale}SaleAmount")
        return df.select(
            year_month(f"{sale}SaleDate").alias("month"),
            F.lit(corrected).alias("corrected"),
            (amount * first).alias("first"),
            (amount * now).alias("now"),
        )

    parts = part(current, "", 0, 1, 1).unionByName(part(corrections, "new.", 1, -1, 0))
    parts = parts.unionByName(part(corrections, "old.", 0, 1, 0))
    totals = parts.where("month is not null").groupBy("month").agg(
        F.sum("corrected").alias("corrected_sales"), *[sum_parts(exact_parts(c)).alias(c) for c in ("first", "now")]
    )
    return totals.select(
        "month",
        "corrected_sales",
        F.coalesce(parts_value("first"), F.lit(0.0)).alias("first_amount"),
        F.coalesce(parts_value("now"), F.lit(0.0)).alias("current_amount"),
        parts_value(minus_parts("now", "first")).alias("change"),
    )


def run_apply_sales_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales as first delivered, then apply everything sent later."""
    db = new_star_database(spark, "corrections")
    receipts = read_table(spark, folder, "receipts")
    _fill(spark, db, sales.FACT_SALES, sales.prepare_receipts(receipts))
    recreate_table(spark, db, REPLACED_SALES)
    corrections = apply_sales_corrections(spark, db, receipts)
    return monthly_effect(spark.table(qualified(db, sales.FACT_SALES.name)), corrections)


# ------------------------------------------------------------- customer versions


def customer_versions(shoppers: DataFrame) -> DataFrame:
    """Every distinct state of a customer in arrival order, with the time it was valid.

    A delivery that repeats the latest name, region and join date opens no version.
    """
    details = F.struct(
        null_if_missing("name").alias("Name"),
        clean_label("region").alias("Region"),
        parse_date(null_if_missing("join_date")).alias("JoinDate"),
    )
    rows = shoppers.select(F.col("customer_id").alias("CustomerID"), details.alias("details"), *ARRIVAL_ORDER)
    arrival = Window.partitionBy("CustomerID").orderBy(*ARRIVAL_ORDER)
    opened = rows.withColumns(
        {"_before": F.lag("details").over(arrival), "_row": F.row_number().over(arrival)}
    ).where((F.col("_row") == 1) | ~F.col("details").eqNullSafe(F.col("_before")))
    versions = Window.partitionBy("CustomerID").orderBy("_row")
    return opened.select(
        "CustomerID",
        F.row_number().over(versions).alias("version"),
        "details.*",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(versions).alias("valid_to"),
    )


def link_to_versions(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sale of a known customer with the ``CustomerKey`` valid on its date.

    Sales older than the first version, or without a date, belong to the first.  Both inputs
    should be stored tables: Spark can then split a customer with very many sales.
    """
    day = F.col("SaleDate")
    began = (F.col("version") == 1) | (day >= F.col("valid_from").cast("date"))
    lasted = F.col("valid_to").isNull() | (day < F.col("valid_to").cast("date"))
    valid = F.when(day.isNull(), F.col("version") == 1).otherwise(began & lasted)
    spans = versions.select(F.col("CustomerID").alias("_id"), "CustomerKey", "version", "valid_from", "valid_to")
    return facts.join(spans, (F.col("CustomerID") == F.col("_id")) & valid).select(*facts.columns, "CustomerKey")


def customer_history_job(spark: SparkSession, db: str, shoppers: DataFrame, receipts: DataFrame) -> DataFrame:
    """Store the customer versions and the sales linked to them; sales totals per version.

    The surrogate key is numbered when the versions are written and read from the table after.
    """
    keyed = customer_versions(shoppers).withColumn("CustomerKey", F.monotonically_increasing_id() + 1)
    versions = _fill(spark, db, CUSTOMER_VERSIONS, keyed)
    facts = stage(sales.prepare_receipts(receipts), new_run_folder(spark, "sales"))
    linked = _fill(spark, db, VERSIONED_SALES, link_to_versions(facts, versions))
    totals = linked.groupBy("CustomerKey").agg(
        F.count(F.lit(1)).alias("sales"), exact_total("SaleAmount").alias("amount")
    )
    return versions.join(totals, "CustomerKey", "left").select(
        *CUSTOMER_VERSIONS.column_names,
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("amount", F.lit(0.0)).alias("SaleAmount"),
    )


def run_customer_history_job(spark: SparkSession, folder: str) -> DataFrame:
    db = new_star_database(spark, "customer_history")
    return customer_history_job(spark, db, read_table(spark, folder, "shoppers"), read_table(spark, folder, "receipts"))
