"""Sales queries over a folder of raw tables: each function takes the session and
the folder, and returns a DataFrame.  Reports built on the prepared fact use the
same preparation as the warehouse load."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date, quarter_label, sale_year, tenure_years, year_month
from starmart.functions.measures import price_tier
from starmart.functions import sql_text as q
from starmart.functions.numbers import MONEY_TYPE, exact_parts, minus_parts, number_text, parse_number, parts_value, sum_parts
from starmart.functions.text import clean_label
from starmart.operators.aggregates import (
    exact_total,
    exact_mean,
    grand_total,
    group_avg,
    group_sum,
    group_sum_known_keys,
)
from starmart.operators.constraints import Reference, foreign_key_violations, primary_key_violations
from starmart.operators.dedupe import keep_first
from starmart.operators.ranking import smallest_prefix_reaching
from starmart.plans import sales
from starmart.plans.warehouse import stage
from starmart.plans.workspace import new_run_folder
from starmart.sources.tables import read_table


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def prepared_sales(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Prepared sales; ``columns`` limits the fact columns (and so the columns read)."""
    return sales.prepare_receipts(_raw(spark, folder, "receipts"), columns or None)


def prepared_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared customers (first delivery per id)."""
    return sales.prepare_customers(_raw(spark, folder, "shoppers"))


def prepared_products(spark: SparkSession, folder: str) -> DataFrame:
    return sales.prepare_goods(_raw(spark, folder, "goods"))


# --------------------------------------------------------- raw-file reports


def run_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_by_region(_raw(spark, folder, "receipts"), _raw(spark, folder, "shoppers"))


def run_sales_by_region_deduped(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_by_region_deduped(
        _raw(spark, folder, "receipts"), _raw(spark, folder, "shoppers")
    )


def run_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_by_category(_raw(spark, folder, "receipts"), _raw(spark, folder, "goods"))


def run_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_customers(_raw(spark, folder, "receipts"), _raw(spark, folder, "shoppers"), 5)


def run_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_concentration(
        _raw(spark, folder, "receipts"), _raw(spark, folder, "shoppers"), 5
    )


def run_lookup_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw sale with the region of every customer row sharing its id (left join,
    region as stored); unmatched sales keep one row with a null region."""
    receipts = _raw(spark, folder, "receipts").select("transaction_id", "customer_id")
    shoppers = _raw(spark, folder, "shoppers").select("customer_id", "region")
    return receipts.join(shoppers, "customer_id", "left").select(
        "transaction_id", "customer_id", "region"
    )


def _raw_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder, "receipts").select(
        "store_id", "campaign_id", number_text("sale_amount").alias("SaleAmount")
    )


def run_group_sum_known_keys(spark: SparkSession, folder: str) -> DataFrame:
    return group_sum_known_keys(_raw_amounts(spark, folder), "campaign_id", "SaleAmount", "SaleAmount")


def run_group_sum(spark: SparkSession, folder: str) -> DataFrame:
    return group_sum(_raw_amounts(spark, folder), "campaign_id", "SaleAmount", "SaleAmount")


def run_group_avg(spark: SparkSession, folder: str) -> DataFrame:
    return group_avg(_raw_amounts(spark, folder), "store_id", "SaleAmount", "AvgSaleAmount")


def run_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    return grand_total(_raw_amounts(spark, folder), "SaleAmount", "SaleAmount")


# ------------------------------------------------------- value inspections


def run_coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw amount text and the number read from it."""
    texts = _raw(spark, folder, "receipts").select(F.col("sale_amount").alias("raw_text"))
    texts = texts.where(F.col("raw_text").isNotNull()).distinct()
    return texts.select("raw_text", parse_number("raw_text").alias("value"))


def run_coerce_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw sale date text and the date read from it."""
    texts = _raw(spark, folder, "receipts").select(F.col("sale_date").alias("raw_text"))
    texts = texts.where(F.col("raw_text").isNotNull()).distinct()
    return texts.select("raw_text", parse_date("raw_text").alias("value"))


def run_normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw region spelling and its cleaned form."""
    texts = _raw(spark, folder, "shoppers").select(F.col("region").alias("raw_text"))
    texts = texts.where(F.col("raw_text").isNotNull()).distinct()
    return texts.select("raw_text", clean_label("raw_text").alias("cleaned"))


def run_tenure_years(spark: SparkSession, folder: str) -> DataFrame:
    customers = prepared_customers(spark, folder)
    return customers.select(
        "CustomerID",
        tenure_years("JoinDate", sales.DEFAULT_AS_OF).alias("customer_tenure_years"),
    )


def run_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    products = prepared_products(spark, folder)
    return products.select("ProductID", "UnitPrice", price_tier("UnitPrice").alias("price_tier"))


def run_sale_period(spark: SparkSession, folder: str) -> DataFrame:
    s = prepared_sales(spark, folder, "TransactionID", "SaleDate")
    return s.select(
        "TransactionID",
        sale_year("SaleDate").alias("sale_year"),
        quarter_label("SaleDate").alias("sale_quarter"),
    )


# --------------------------------------------------------- key checks, dedupe


def run_dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return keep_first(_raw(spark, folder, "receipts"), "transaction_id")


def run_primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return primary_key_violations(_raw(spark, folder, "receipts"), "transaction_id")


def run_foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orphaned customer and product references of the prepared sales.

    The customer ids are stored first: Spark splits a customer with very many sales only if
    the ids it joins come straight from a shuffle.
    """
    s = prepared_sales(spark, folder, "TransactionID", "CustomerID", "ProductID")
    known = stage(_raw(spark, folder, "shoppers").select("customer_id").distinct(), new_run_folder(spark, "known_customers"))
    refs = [
        Reference("CustomerID", known, "customer_id", unique=True),
        Reference("ProductID", _raw(spark, folder, "goods"), "product_id", unique=True),
    ]
    return foreign_key_violations(s, "TransactionID", refs)


# ------------------------------------------------ reports on the prepared fact


def run_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean prepared sale amount per quarter label, in label order (a chart's data)."""
    s = prepared_sales(spark, folder, "SaleDate", "SaleAmount").where(F.col("SaleDate").isNotNull())
    return (
        s.groupBy(quarter_label("SaleDate").alias("x"))
        .agg(exact_mean("SaleAmount").alias("y"))
        .orderBy("x")
    )


def run_sales_by_year_quarter(spark: SparkSession, folder: str) -> DataFrame:
    s = sales.extend_sales(prepared_sales(spark, folder, "SaleDate", "SaleAmount")).where(F.col("SaleDate").isNotNull())
    return (
        s.groupBy("sale_year", "sale_quarter")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.coalesce(exact_total("SaleAmount"), F.lit(0.0)).alias("SaleAmount"),
        )
        .orderBy("sale_year", "sale_quarter")
    )


def run_sales_by_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    s = prepared_sales(spark, folder, "ProductID", "SaleAmount").select("ProductID", "SaleAmount")
    tiers = prepared_products(spark, folder).select(
        "ProductID", price_tier("UnitPrice").alias("price_tier")
    )
    per_product = s.where(F.col("ProductID").isNotNull()).groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("sales"),
        sum_parts(exact_parts("SaleAmount")).alias("amount"),
    )
    return (
        per_product.join(tiers, "ProductID", "inner")
        .groupBy("price_tier")
        .agg(
            F.sum("sales").cast("bigint").alias("sales"),
            F.coalesce(parts_value(sum_parts("amount")), F.lit(0.0)).alias("SaleAmount"),
        )
    )


def run_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    s = prepared_sales(spark, folder, "StoreID", "CustomerID", "SaleAmount")
    return s.groupBy("StoreID").agg(
        F.count(F.lit(1)).alias("sales"),
        F.countDistinct("CustomerID").alias("customers"),
        F.coalesce(exact_total("SaleAmount"), F.lit(0.0)).alias("SaleAmount"),
    )


def run_monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per month with the change from the previous calendar month.

    The sales are aggregated once; the window then runs over the per-month rows
    (one per month of data, never over the sales).  A previous row that is not the
    previous calendar month means that month had no sales, so it counts as 0.0.
    """
    s = prepared_sales(spark, folder, "SaleDate", "SaleAmount").where(F.col("SaleDate").isNotNull())
    months = s.groupBy(F.trunc("SaleDate", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("sales"),
        sum_parts(exact_parts("SaleAmount")).alias("_amount"),
    )
    in_order = Window.orderBy("m")
    prev_m, prev_amount = F.lag("m").over(in_order), F.lag("_amount").over(in_order)
    previous = F.when(prev_m == F.add_months("m", -1), prev_amount)
    change = F.when(prev_m.isNotNull(), parts_value(minus_parts("_amount", previous)))
    return months.select(
        year_month("m").alias("month"),
        "sales",
        F.coalesce(parts_value("_amount"), F.lit(0.0)).alias("SaleAmount"),
        change.alias("change"),
    ).orderBy("month")


def run_unmatched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared sales by kind of unmatched reference, with count and revenue.

    Sales are first summed per (customer, product) pair, so the two dimension
    lookups join one row per pair rather than one per sale.
    """
    s = prepared_sales(spark, folder, "CustomerID", "ProductID", "SaleAmount")
    pairs = s.groupBy("CustomerID", "ProductID").agg(
        F.count(F.lit(1)).alias("_sales"),
        sum_parts(exact_parts("SaleAmount")).alias("_amount"),
    )
    known_c = (
        _raw(spark, folder, "shoppers").select(F.col("customer_id").alias("_c")).distinct()
        .withColumn("_c_ok", F.lit(True))
    )
    known_p = (
        _raw(spark, folder, "goods").select(F.col("product_id").alias("_p")).distinct()
        .withColumn("_p_ok", F.lit(True))
    )
    tagged = pairs.join(known_c, F.col("CustomerID") == F.col("_c"), "left").join(
        known_p, F.col("ProductID") == F.col("_p"), "left"
    )
    reason = (
        F.when(F.col("CustomerID").isNull(), "customer null")
        .when(F.col("_c_ok").isNull(), "customer unknown")
        .when(F.col("ProductID").isNull(), "product null")
        .when(F.col("_p_ok").isNull(), "product unknown")
        .otherwise("matched")
    )
    return tagged.groupBy(reason.alias("reason")).agg(
        F.sum("_sales").cast("bigint").alias("sales"),
        F.coalesce(parts_value(sum_parts("_amount")), F.lit(0.0)).alias("SaleAmount"),
    )


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per known customer (0 for customers without sales), exact decimal."""
    s = prepared_sales(spark, folder, "CustomerID", "SaleAmount").where(F.col("CustomerID").isNotNull())
    per_customer = s.groupBy("CustomerID").agg(
        F.sum(F.col("SaleAmount").cast(MONEY_TYPE)).alias("_rev")
    )
    customers = prepared_customers(spark, folder).select("CustomerID")
    return customers.join(per_customer, "CustomerID", "left").select(
        "CustomerID", F.coalesce(F.col("_rev"), F.lit(0).cast(MONEY_TYPE)).cast("decimal(38,6)").alias("revenue")
    )


def run_customer_pareto_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest number of top customers holding 80% of the revenue of known customers."""
    revenue = customer_revenue(spark, folder)
    order = [F.col("revenue").desc(), F.col("CustomerID").asc()]
    k, top, total, customers = smallest_prefix_reaching(revenue, "revenue", order, Decimal("0.8"))
    share = float(top / total * 100) if total else 0.0
    return spark.createDataFrame(
        [(customers, float(total), k, share)],
        "customers bigint, total_revenue double, cutoff bigint, cutoff_share_pct double",
    )


# ------------------------------------------------ results restated as DuckDB SQL
# Each constant recomputes one query over the raw tables (views named after them).

_AMOUNT = q.money("sale_amount")

SALES_BY_REGION_SQL = f"""
SELECT Region, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS SaleAmount
FROM (SELECT r.customer_id, {_AMOUNT} AS amount FROM receipts r) s
JOIN (SELECT customer_id, {q.label('region')} AS Region FROM shoppers) c USING (customer_id)
WHERE Region IS NOT NULL
GROUP BY Region ORDER BY SaleAmount DESC, Region
"""

SALES_BY_REGION_DEDUPED_SQL = f"""
SELECT Region, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS SaleAmount
FROM (SELECT r.customer_id, {_AMOUNT} AS amount FROM receipts r) s
JOIN (SELECT customer_id, {q.label('region')} AS Region
      FROM {q.first_arrival('shoppers', 'customer_id')}) c USING (customer_id)
WHERE Region IS NOT NULL
GROUP BY Region ORDER BY SaleAmount DESC, Region
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT Category, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS SaleAmount
FROM (SELECT product_id, {_AMOUNT} AS amount FROM receipts) s
JOIN (SELECT product_id, {q.nullify('category')} AS Category FROM goods) g USING (product_id)
WHERE Category IS NOT NULL
GROUP BY Category ORDER BY SaleAmount DESC, Category
"""

_NAME_TOTALS = f"""
SELECT Name, COALESCE(SUM(amount), 0) AS total
FROM (SELECT customer_id, {_AMOUNT} AS amount FROM receipts) s
JOIN (SELECT customer_id, {q.nullify('name')} AS Name FROM shoppers) c USING (customer_id)
WHERE Name IS NOT NULL GROUP BY Name
"""

TOP_CUSTOMERS_SQL = f"""
SELECT Name, CAST(total AS DOUBLE) AS SaleAmount FROM ({_NAME_TOTALS}) t
ORDER BY total DESC, Name LIMIT 5
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH t AS ({_NAME_TOTALS}),
top AS (SELECT total FROM t ORDER BY total DESC, Name LIMIT 5)
SELECT CAST(5 AS INTEGER) AS top_n,
       CAST(COALESCE((SELECT SUM(total) FROM top), 0) AS DOUBLE) AS top_revenue,
       CAST(COALESCE((SELECT SUM(total) FROM t), 0) AS DOUBLE) AS total_revenue,
       CASE WHEN COALESCE((SELECT SUM(total) FROM t), 0) = 0 THEN 0.0
            ELSE CAST((SELECT SUM(total) FROM top) AS DOUBLE)
                 / CAST((SELECT SUM(total) FROM t) AS DOUBLE) * 100 END AS share_pct
"""

GROUP_SUM_KNOWN_KEYS_SQL = f"""
SELECT campaign_id, CAST(COALESCE(SUM({_AMOUNT}), 0) AS DOUBLE) AS SaleAmount
FROM receipts WHERE campaign_id IS NOT NULL GROUP BY campaign_id
"""

GROUP_SUM_SQL = f"""
SELECT campaign_id, CAST(SUM({_AMOUNT}) AS DOUBLE) AS SaleAmount FROM receipts GROUP BY campaign_id
"""

GROUP_AVG_SQL = f"""
SELECT store_id, CAST(SUM({_AMOUNT}) AS DOUBLE) / COUNT({_AMOUNT}) AS AvgSaleAmount
FROM receipts GROUP BY store_id
"""

GRAND_TOTAL_SQL = f"""
SELECT CAST(COALESCE(SUM({_AMOUNT}), 0) AS DOUBLE) AS SaleAmount FROM receipts
"""

LOOKUP_JOIN_FANOUT_SQL = """
SELECT r.transaction_id, r.customer_id, s.region
FROM receipts r LEFT JOIN shoppers s ON r.customer_id = s.customer_id
"""

COERCE_NUMERIC_SQL = f"""
SELECT raw_text, {q.number('raw_text')} AS value
FROM (SELECT DISTINCT sale_amount AS raw_text FROM receipts WHERE sale_amount IS NOT NULL)
"""

COERCE_DATE_SQL = f"""
SELECT raw_text, {q.date('raw_text')} AS value
FROM (SELECT DISTINCT sale_date AS raw_text FROM receipts WHERE sale_date IS NOT NULL)
"""

NORMALIZE_TEXT_SQL = f"""
SELECT raw_text, {q.label('raw_text')} AS cleaned
FROM (SELECT DISTINCT region AS raw_text FROM shoppers WHERE region IS NOT NULL)
"""

DEDUPE_KEEP_FIRST_SQL = f"SELECT * FROM {q.first_arrival('receipts', 'transaction_id')}"

PRIMARY_KEY_CHECK_SQL = """
SELECT transaction_id, COUNT(*) AS rows,
       CASE WHEN transaction_id IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM receipts GROUP BY transaction_id
HAVING transaction_id IS NULL OR COUNT(*) > 1
"""

FOREIGN_KEY_CHECK_SQL = f"""
SELECT TransactionID, 'CustomerID' AS "column", CustomerID AS value FROM {q.prepared_sales()} s
WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT customer_id FROM shoppers)
UNION ALL
SELECT TransactionID, 'ProductID', ProductID FROM {q.prepared_sales()} s
WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT product_id FROM goods)
"""

SALE_PERIOD_SQL = f"""
SELECT TransactionID, CAST(year(SaleDate) AS INTEGER) AS sale_year,
       'Q' || CAST(quarter(SaleDate) AS VARCHAR) AS sale_quarter
FROM {q.prepared_sales()} s
"""

CHART_SERIES_SQL = f"""
SELECT 'Q' || CAST(quarter(SaleDate) AS VARCHAR) AS x,
       CAST(SUM(CAST(SaleAmount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(SaleAmount) AS y
FROM {q.prepared_sales()} s WHERE SaleDate IS NOT NULL GROUP BY x ORDER BY x
"""

SALES_BY_YEAR_QUARTER_SQL = f"""
SELECT CAST(year(SaleDate) AS INTEGER) AS sale_year,
       'Q' || CAST(quarter(SaleDate) AS VARCHAR) AS sale_quarter,
       COUNT(*) AS sales,
       CAST(COALESCE(SUM(CAST(SaleAmount AS DECIMAL(18,2))), 0) AS DOUBLE) AS SaleAmount
FROM {q.prepared_sales()} s WHERE SaleDate IS NOT NULL
GROUP BY ALL ORDER BY sale_year, sale_quarter
"""

SALES_BY_STORE_SQL = f"""
SELECT StoreID, COUNT(*) AS sales, COUNT(DISTINCT CustomerID) AS customers,
       CAST(COALESCE(SUM(CAST(SaleAmount AS DECIMAL(18,2))), 0) AS DOUBLE) AS SaleAmount
FROM {q.prepared_sales()} s GROUP BY StoreID
"""

UNMATCHED_SALES_SQL = f"""
SELECT reason, COUNT(*) AS sales,
       CAST(COALESCE(SUM(CAST(SaleAmount AS DECIMAL(18,2))), 0) AS DOUBLE) AS SaleAmount
FROM (SELECT SaleAmount, CASE
        WHEN CustomerID IS NULL THEN 'customer null'
        WHEN CustomerID NOT IN (SELECT customer_id FROM shoppers) THEN 'customer unknown'
        WHEN ProductID IS NULL THEN 'product null'
        WHEN ProductID NOT IN (SELECT product_id FROM goods) THEN 'product unknown'
        ELSE 'matched' END AS reason
      FROM {q.prepared_sales()} s) t
GROUP BY reason
"""

SALES_BY_PRICE_TIER_SQL = f"""
SELECT CASE WHEN p.UnitPrice IS NULL THEN 'Unknown' WHEN p.UnitPrice < 335 THEN 'Low'
            WHEN p.UnitPrice < 667 THEN 'Medium' ELSE 'High' END AS price_tier,
       COUNT(*) AS sales,
       CAST(COALESCE(SUM(CAST(s.SaleAmount AS DECIMAL(18,2))), 0) AS DOUBLE) AS SaleAmount
FROM {q.prepared_sales()} s
JOIN (SELECT product_id AS ProductID, {q.number('unit_price')} AS UnitPrice FROM goods) p
  USING (ProductID)
GROUP BY price_tier
"""

TENURE_YEARS_SQL = f"""
SELECT CustomerID, date_diff('day', JoinDate, DATE '2026-01-01') / 365.25 AS customer_tenure_years
FROM {q.prepared_customers()} c
"""

PRICE_TIER_SQL = f"""
SELECT ProductID, UnitPrice,
       CASE WHEN UnitPrice IS NULL THEN 'Unknown' WHEN UnitPrice < 335 THEN 'Low'
            WHEN UnitPrice < 667 THEN 'Medium' ELSE 'High' END AS price_tier
FROM (SELECT product_id AS ProductID, {q.number('unit_price')} AS UnitPrice FROM goods)
"""

MONTHLY_SALES_TREND_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', SaleDate) AS m, COUNT(*) AS sales,
         COALESCE(SUM(CAST(SaleAmount AS DECIMAL(18,2))), 0) AS amount
  FROM {q.prepared_sales()} s WHERE SaleDate IS NOT NULL GROUP BY 1)
SELECT strftime(m.m, '%Y-%m') AS month, m.sales, CAST(m.amount AS DOUBLE) AS SaleAmount,
       CASE WHEN m.m = (SELECT MIN(m) FROM m) THEN NULL
            ELSE CAST(m.amount - COALESCE(p.amount, 0) AS DOUBLE) END AS change
FROM m LEFT JOIN m p ON p.m + INTERVAL 1 MONTH = m.m
ORDER BY month
"""
