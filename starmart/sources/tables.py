"""Raw source tables as delivered: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the sales star (shoppers, goods, receipts) and of the food
# production star (prod_lines, food_products, batch_runs).
RAW_TABLES = ("shoppers", "goods", "receipts", "prod_lines", "food_products", "batch_runs")

# Delivery order of raw lines: landing time, then file, then line in the file.
ARRIVAL_ORDER = ("landed_at", "src_file", "src_line")

# Declared schemas of the raw tables, used where no Parquet footer supplies one
# (delimited text and streams).
RAW_SCHEMAS = {
    "shoppers": (
        "customer_id bigint, name string, region string, join_date string, "
        "src_file string, src_line bigint, landed_at timestamp_ntz"
    ),
    "goods": "product_id bigint, product_name string, category string, unit_price string",
    "receipts": (
        "transaction_id bigint, sale_date string, customer_id bigint, product_id bigint, "
        "store_id bigint, campaign_id bigint, sale_amount string, "
        "src_file string, src_line bigint, landed_at timestamp_ntz"
    ),
    "prod_lines": "line_id bigint, line_name string, plant string, capacity_units_per_hour int",
    "food_products": (
        "product_id bigint, product_name string, category string, batch_size_kg string, "
        "shelf_life_days int"
    ),
    "batch_runs": (
        "run_id bigint, run_date string, line_id bigint, product_id bigint, shift_name string, "
        "units_produced string, defect_units string, downtime_minutes string, "
        "defect_rate_pct string, src_file string, src_line bigint, landed_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> tuple[DataFrame, ...]:
    """Read several raw tables from one folder."""
    return tuple(read_table(spark, folder, n) for n in names)
