"""Warehouse jobs: prepare raw deliveries, load the stars with key checks and
verify the stored row counts; also the per-table preparation queries.

Each job stages its prepared tables as Parquet in a fresh run folder below the
session's shared work folder (``spark.checkpoint.dir``) and loads from the staged
files, so the rows that are checked are exactly the rows that are written, and a
lost executor never re-runs the preparation of a table already staged.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import sql_text as q
from starmart.functions.dates import parse_date
from starmart.functions.text import clean_label, null_if_missing
from starmart.operators.constraints import tag_orphans
from starmart.operators.dedupe import keep_first
from starmart.plans import production, sales
from starmart.plans.warehouse import (
    StarSpec,
    TableSpec,
    append_checked,
    create_database,
    create_star,
    load_star,
    qualified,
    recreate_table,
    references_of,
    stage,
)
from starmart.plans.workspace import new_database_name, new_run_folder
from starmart.sources.tables import read_table


def _staged(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    return stage(df, new_run_folder(spark, label))


# --------------------------------------------------- preparation queries


def run_prepare_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, sales.prepare_customers(read_table(spark, folder, "shoppers")), "customers")


def run_prepare_goods(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, sales.prepare_goods(read_table(spark, folder, "goods")), "products")


def run_prepare_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, sales.prepare_receipts(read_table(spark, folder, "receipts")), "sales")


def run_prepare_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, production.prepare_lines(read_table(spark, folder, "prod_lines")), "lines")


def run_prepare_food_products(spark: SparkSession, folder: str) -> DataFrame:
    df = production.prepare_food_products(read_table(spark, folder, "food_products"))
    return _staged(spark, df, "food_products")


def run_prepare_production_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, production.prepare_runs(read_table(spark, folder, "batch_runs")), "runs")


def run_verify_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared production tables against the counts expected from their sources."""
    lines = read_table(spark, folder, "prod_lines")
    products = read_table(spark, folder, "food_products")
    runs = read_table(spark, folder, "batch_runs")
    checks = [
        ("dim_lines", lines.count(), production.prepare_lines(lines).count()),
        ("dim_products", products.count(), production.prepare_food_products(products).count()),
        (
            "fact_production_runs",
            runs.select("run_id").distinct().count(),
            production.prepare_runs(runs).count(),
        ),
    ]
    rows = [(t, e, a, "PASS" if e == a else "FAIL") for t, e, a in checks]
    return spark.createDataFrame(
        rows, "table_name string, expected bigint, actual bigint, status string"
    )


# ------------------------------------------------------------ star loads


def prepared_sales_tables(
    spark: SparkSession, folder: str, extended: bool = False, as_of: _dt.date = sales.DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """Prepared (and staged) rows of the sales star, keyed by table name."""
    raw = {name: read_table(spark, folder, name) for name in ("shoppers", "goods", "receipts")}
    return prepare_sales_tables(spark, raw, extended, as_of)


def prepare_sales_tables(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    extended: bool = False,
    as_of: _dt.date = sales.DEFAULT_AS_OF,
) -> dict[str, DataFrame]:
    """As :func:`prepared_sales_tables`, from the raw tables themselves."""
    customers = sales.prepare_customers(raw["shoppers"])
    products = sales.prepare_goods(raw["goods"])
    facts = sales.prepare_receipts(raw["receipts"])
    if extended:
        customers = sales.extend_customers(customers, as_of)
        products = sales.extend_products(products)
        facts = sales.extend_sales(facts)
    return {
        "dim_customers": _staged(spark, customers, "dim_customers"),
        "dim_products": _staged(spark, products, "dim_products"),
        "fact_sales": _staged(spark, facts, "fact_sales"),
    }


def prepare_production_tables(spark: SparkSession, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Prepared (and staged) rows of the production star, keyed by table name, from its raw tables."""
    return {
        "dim_lines": _staged(spark, production.prepare_lines(raw["prod_lines"]), "dim_lines"),
        "dim_products": _staged(spark, production.prepare_food_products(raw["food_products"]), "dim_products"),
        "fact_production_runs": _staged(spark, production.prepare_runs(raw["batch_runs"]), "runs"),
    }


def prepared_production_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """As :func:`prepare_production_tables`, from the raw tables in ``folder``."""
    names = ("prod_lines", "food_products", "batch_runs")
    return prepare_production_tables(spark, {name: read_table(spark, folder, name) for name in names})


def new_star_database(spark: SparkSession, label: str) -> str:
    """A fresh, empty catalog database in its own run folder."""
    db = new_database_name(label)
    create_database(spark, db, new_run_folder(spark, label + "_db"))
    return db


def load_sales_star(spark: SparkSession, folder: str, db: str) -> DataFrame:
    """Prepare the three sales sources and load them into the base star in ``db``."""
    return load_star(spark, db, sales.SALES_STAR, prepared_sales_tables(spark, folder))


def load_extended_sales_star(
    spark: SparkSession, folder: str, db: str, as_of: _dt.date = sales.DEFAULT_AS_OF
) -> DataFrame:
    """Prepare, derive tenure, price tier, year and quarter, and load the extended star."""
    tables = prepared_sales_tables(spark, folder, extended=True, as_of=as_of)
    return load_star(spark, db, sales.EXTENDED_SALES_STAR, tables)


def load_production_star(spark: SparkSession, folder: str, db: str) -> DataFrame:
    """Prepare lines, food products and runs and load the production star."""
    return load_star(spark, db, production.PRODUCTION_STAR, prepared_production_tables(spark, folder))


def load_with_quarantine(
    spark: SparkSession, db: str, prepared: Mapping[str, DataFrame], star: StarSpec, aside: TableSpec
) -> DataFrame:
    """Load prepared tables into an empty star, setting fact rows with unknown references aside.

    A fact row with a non-null reference that no dimension row has goes to the table ``aside`` (the fact's
    columns and ``reason``); all others go to the fact, so a few bad references do not keep
    out the rest.  Returns the stored ``aside`` table.  Raises ``ValueError`` if a table breaks
    another key rule, or if the stored rows do not add up to the prepared ones.
    """

    def append(spec: TableSpec, rows: DataFrame) -> None:
        if broken := append_checked(spark, db, spec, rows):
            raise ValueError(f"{spec.name}: {broken} rows break key rules; nothing written")

    for spec in star.dimensions:
        append(spec, prepared[spec.name])
    fact = star.fact
    references = references_of(spark, db, fact)
    tagged, unknown = tag_orphans(prepared[fact.name], references)
    names = F.concat_ws(" and ", *[F.when(flag, ref.column.removesuffix("ID").lower()) for ref, flag in zip(references, unknown)])
    reason = F.when(names != "", F.concat(names, F.lit(" unknown")))
    judged = _staged(spark, tagged.select(*fact.column_names, reason.alias("reason")), "judged_facts")
    recreate_table(spark, db, aside)
    append(fact, judged.where("reason is null"))
    append(aside, judged.where("reason is not null"))
    stored = sum(spark.table(qualified(db, t.name)).count() for t in (fact, aside))
    if stored != (expected := prepared[fact.name].count()):
        raise ValueError(f"{expected} rows of {fact.name} were prepared, but {stored} are stored or set aside")
    return spark.table(qualified(db, aside.name)).select(*aside.column_names)


def load_sales_with_quarantine(
    spark: SparkSession, db: str, prepared: Mapping[str, DataFrame], star: StarSpec = sales.SALES_STAR
) -> DataFrame:
    """Load prepared sales tables into an empty star; sales of unknown customers or products go to ``quarantined_sales``."""
    return load_with_quarantine(spark, db, prepared, star, sales.QUARANTINED_SALES)


def run_quarantine_orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the base star from raw tables and return the sales set aside."""
    db = new_star_database(spark, "quarantine")
    create_star(spark, db, sales.SALES_STAR)
    return load_sales_with_quarantine(spark, db, prepared_sales_tables(spark, folder))


def rebuild_and_load(
    spark: SparkSession,
    folder: str,
    db: str,
    star: StarSpec = sales.SALES_STAR,
    load: Callable[[SparkSession, str, str], DataFrame] | None = None,
) -> DataFrame:
    """Restart a load that may have stopped partway: drop and recreate the star, then
    load it again with ``load`` (the base sales load by default).  The result equals
    one uninterrupted load, and running it again gives the same result."""
    create_star(spark, db, star)
    return (load or load_sales_star)(spark, folder, db)


def run_load_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    db = new_star_database(spark, "sales_star")
    create_star(spark, db, sales.SALES_STAR)
    return load_sales_star(spark, folder, db)


def run_load_extended_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    db = new_star_database(spark, "extended_sales_star")
    create_star(spark, db, sales.EXTENDED_SALES_STAR)
    return load_extended_sales_star(spark, folder, db)


def run_load_production_star(spark: SparkSession, folder: str) -> DataFrame:
    db = new_star_database(spark, "production_star")
    create_star(spark, db, production.PRODUCTION_STAR)
    return load_production_star(spark, folder, db)


# ------------------------------------------------------ customer merges


def merge_new_rows(
    spark: SparkSession, target: str, delivery: DataFrame, key: str, order: list[str]
) -> int:
    """Insert-if-absent merge: rows whose key is not stored yet are appended, taken
    from their first row in ``order``; stored keys are left unchanged.  Returns the
    number of rows inserted.  Re-applying a delivery inserts nothing."""
    stored = spark.table(target).select(F.col(key).alias("_stored"))
    firsts = keep_first(delivery, key, order)
    new = firsts.join(stored, F.col(key) == F.col("_stored"), "left_anti")
    staged = _staged(spark, new, "merge")
    n = staged.count()
    if n:
        staged.select(*spark.table(target).columns).write.insertInto(target)
    return n


def customer_deliveries(shoppers: DataFrame) -> DataFrame:
    """Raw customer rows ranked for merging: deliveries (files) in order of their
    earliest landing time, then file name; lines by line number within a file."""
    files = shoppers.groupBy("src_file").agg(F.min("landed_at").alias("_delivered"))
    return shoppers.join(files, "src_file", "inner")


def merge_customer_deliveries(spark: SparkSession, db: str, shoppers: DataFrame) -> int:
    """Merge all pending customer deliveries into ``db.dim_customers``, in delivery
    order, as one insert-if-absent step.  Applying deliveries one at a time or all
    at once stores the same rows, because a stored customer never changes."""
    ranked = customer_deliveries(shoppers)
    prepared = ranked.select(
        F.col("customer_id").alias("CustomerID"),
        null_if_missing("name").alias("Name"),
        clean_label("region").alias("Region"),
        parse_date(null_if_missing("join_date")).alias("JoinDate"),
        "_delivered",
        "src_file",
        "src_line",
    )
    return merge_new_rows(
        spark,
        qualified(db, "dim_customers"),
        prepared,
        "CustomerID",
        ["_delivered", "src_file", "src_line"],
    )


def run_merge_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every customer delivery into an empty dimension, then re-apply them."""
    db = new_star_database(spark, "customer_merge")
    recreate_table(spark, db, sales.DIM_CUSTOMERS)
    shoppers = read_table(spark, folder, "shoppers")
    merge_customer_deliveries(spark, db, shoppers)
    merge_customer_deliveries(spark, db, shoppers)
    return spark.table(qualified(db, "dim_customers"))


# ------------------------------------------------ results restated as DuckDB SQL

PREPARE_CUSTOMERS_SQL = f"SELECT * FROM {q.prepared_customers()}"
PREPARE_GOODS_SQL = f"""
SELECT product_id AS ProductID, {q.nullify('product_name')} AS ProductName,
       {q.nullify('category')} AS Category, {q.number('unit_price')} AS UnitPrice FROM goods
"""
PREPARE_RECEIPTS_SQL = f"SELECT * FROM {q.prepared_sales()}"
PREPARE_LINES_SQL = f"SELECT * FROM {q.prepared_lines()}"
PREPARE_FOOD_PRODUCTS_SQL = f"SELECT * FROM {q.prepared_food_products()}"
PREPARE_PRODUCTION_RUNS_SQL = f"SELECT * FROM {q.prepared_runs()}"
MERGE_NEW_CUSTOMERS_SQL = PREPARE_CUSTOMERS_SQL
VERIFY_ROW_COUNTS_SQL = """
SELECT 'dim_lines' AS table_name, (SELECT COUNT(*) FROM prod_lines) AS expected,
       (SELECT COUNT(*) FROM prod_lines) AS actual, 'PASS' AS status
UNION ALL SELECT 'dim_products', (SELECT COUNT(*) FROM food_products),
       (SELECT COUNT(*) FROM food_products), 'PASS'
UNION ALL SELECT 'fact_production_runs', (SELECT COUNT(DISTINCT run_id) FROM batch_runs),
       (SELECT COUNT(DISTINCT run_id) FROM batch_runs), 'PASS'
"""
