"""Approximate reports for inputs too large for exact distinct counts, quantiles
or frequency tables.  Memory per task stays bounded whatever the data size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import year_month
from starmart.operators.sketches import frequent_items
from starmart.plans.sales_reports import prepared_customers, prepared_sales
from starmart.plans.warehouse import stage
from starmart.plans.workspace import new_run_folder
from starmart.sources.tables import read_table


def run_approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales (exact) and distinct customers (HyperLogLog++, about 1% error) per month."""
    s = prepared_sales(spark, folder, "SaleDate", "CustomerID").where(
        F.col("SaleDate").isNotNull() & F.col("CustomerID").isNotNull()
    )
    return s.groupBy(year_month("SaleDate").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("CustomerID", 0.01).alias("customers"),
    )


def run_approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids holding at least 1% of all raw sale lines (0.1% count error)."""
    receipts = read_table(spark, folder, "receipts").select("customer_id")
    return frequent_items(receipts, "customer_id", support=0.01, error=0.001)


def run_approx_sales_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sale count and approximate median and 90th percentile amount per region.

    The customers are stored first, so that Spark can split one with very many sales.
    """
    s = prepared_sales(spark, folder, "CustomerID", "SaleAmount").where(
        F.col("SaleAmount").isNotNull()
    )
    customers = prepared_customers(spark, folder).where(F.col("Region").isNotNull())
    customers = stage(customers.select("CustomerID", "Region"), new_run_folder(spark, "customer_regions"))
    joined = s.join(customers, "CustomerID", "inner")
    q = F.percentile_approx("SaleAmount", [0.5, 0.9], 10000)
    return joined.groupBy("Region").agg(
        F.count(F.lit(1)).alias("sales"), q.alias("_q")
    ).select("Region", "sales", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
