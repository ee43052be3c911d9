"""The sales star: raw customer, product and sale deliveries to reports.

Preparation turns raw deliveries into dimension and fact rows (first arrival per
key, labels cleaned, dates and amounts parsed).  The raw-file reports join the
sales to the customer and product files as delivered: a customer listed twice
counts its sales twice.

Scale: every report that joins sales to customers first sums the sales per
customer id.  The sum is exact (decimal), so the result is the same, while the
join and its shuffle shrink from one row per sale to one row per customer, and a
hot customer (such as a walk-in guest account) is combined on the map side
instead of landing in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date, quarter_label, sale_year, tenure_years
from starmart.functions.measures import percent_of_total, price_tier
from starmart.functions.numbers import exact_parts, number_text, parse_number, parts_value, sum_parts
from starmart.functions.text import clean_label, null_if_missing
from starmart.operators.aggregates import sort_desc, top_n
from starmart.operators.dedupe import keep_first
from starmart.plans.warehouse import StarSpec, TableSpec
from starmart.sources.tables import ARRIVAL_ORDER

DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    (("CustomerID", "bigint"), ("Name", "string"), ("Region", "string"), ("JoinDate", "date")),
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    (
        ("ProductID", "bigint"),
        ("ProductName", "string"),
        ("Category", "string"),
        ("UnitPrice", "double"),
    ),
)
FACT_SALES = TableSpec(
    "fact_sales",
    (
        ("TransactionID", "bigint"),
        ("SaleDate", "date"),
        ("CustomerID", "bigint"),
        ("ProductID", "bigint"),
        ("StoreID", "bigint"),
        ("CampaignID", "bigint"),
        ("SaleAmount", "double"),
    ),
    references={
        "CustomerID": "dim_customers.CustomerID",
        "ProductID": "dim_products.ProductID",
    },
    bucketed=True,
)
SALES_STAR = StarSpec((DIM_CUSTOMERS, DIM_PRODUCTS), FACT_SALES)

# Sales kept out of the fact because a dimension lacks their customer or product.
QUARANTINED_SALES = TableSpec("quarantined_sales", (*FACT_SALES.columns, ("reason", "string")))

# The extended star stores four derived columns and partitions the fact by year.
EXTENDED_SALES_STAR = StarSpec(
    (
        DIM_CUSTOMERS.extended(("customer_tenure_years", "double")),
        DIM_PRODUCTS.extended(("price_tier", "string")),
    ),
    FACT_SALES.extended(
        ("sale_year", "int"), ("sale_quarter", "string"), partition_by=("sale_year",)
    ),
)

# Reference date for tenure in the extended star's scheduled load.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)


# ---------------------------------------------------------------- preparation


def prepare_customers(shoppers: DataFrame) -> DataFrame:
    """One row per customer id from its first delivery: Name as given (missing
    tokens null), Region cleaned, JoinDate parsed."""
    first = keep_first(shoppers.select("customer_id", "name", "region", "join_date",
                                       "landed_at", "src_file", "src_line"), "customer_id")
    return first.select(
        F.col("customer_id").alias("CustomerID"),
        null_if_missing("name").alias("Name"),
        clean_label("region").alias("Region"),
        parse_date(null_if_missing("join_date")).alias("JoinDate"),
    )


def prepare_goods(goods: DataFrame) -> DataFrame:
    """One row per product: text as given (missing tokens null), UnitPrice parsed."""
    return goods.select(
        F.col("product_id").alias("ProductID"),
        null_if_missing("product_name").alias("ProductName"),
        null_if_missing("category").alias("Category"),
        parse_number("unit_price").alias("UnitPrice"),
    )


# Fact columns of a prepared sale and the raw column each is computed from.
SALE_SOURCES = {
    "TransactionID": "transaction_id",
    "SaleDate": "sale_date",
    "CustomerID": "customer_id",
    "ProductID": "product_id",
    "StoreID": "store_id",
    "CampaignID": "campaign_id",
    "SaleAmount": "sale_amount",
}


def _sale_expression(column: str):
    raw = SALE_SOURCES[column]
    if column == "SaleDate":
        return parse_date(raw)
    if column == "SaleAmount":
        return parse_number(raw)
    return F.col(raw)


def prepare_receipts(receipts: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per transaction from its first arrival; SaleDate and SaleAmount
    parsed, ids as given (nulls and orphans kept).

    ``columns`` picks a subset of the fact columns.  Only their raw sources (plus
    the key and the arrival order) are read, since the first-arrival aggregate
    packs whole rows and would otherwise keep every column alive.
    """
    wanted = list(columns or SALE_SOURCES)
    raw = ["transaction_id"] + [SALE_SOURCES[c] for c in wanted if c != "TransactionID"]
    first = keep_first(receipts.select(*raw, *ARRIVAL_ORDER), "transaction_id")
    return sales_from_raw(first, tuple(wanted))


def sales_from_raw(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Shape raw receipt rows as fact rows (no dedupe)."""
    return raw.select(*[_sale_expression(c).alias(c) for c in (columns or SALE_SOURCES)])


def extend_customers(customers: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customers.withColumn("customer_tenure_years", tenure_years("JoinDate", as_of))


def extend_products(products: DataFrame) -> DataFrame:
    return products.withColumn("price_tier", price_tier("UnitPrice"))


def extend_sales(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {"sale_year": sale_year("SaleDate"), "sale_quarter": quarter_label("SaleDate")}
    )


# ------------------------------------------------------ reports on raw files


def sale_amounts(receipts: DataFrame) -> DataFrame:
    """Every raw sale row (repeats included) with the exact parts of its amount."""
    return receipts.select(
        "customer_id", "product_id", exact_parts(number_text("sale_amount")).alias("amount")
    )


def totals_by(amounts: DataFrame, key: str) -> DataFrame:
    """Exact amount total per non-null key, in parts that are null when all amounts are."""
    return (
        amounts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(sum_parts("amount").alias("amount"))
    )


def _label_totals(per_key: DataFrame, labels: DataFrame, key: str, label: str, out: str):
    """Join per-key totals to (key, label) rows, which may repeat a key, and total by
    label; null labels drop out; an all-null group gives 0.0.  ``amount`` keeps the exact total."""
    joined = per_key.join(labels.where(F.col(label).isNotNull()), key, "inner")
    return joined.groupBy(label).agg(
        F.coalesce(parts_value(sum_parts("amount")), F.lit(0.0)).alias(out), sum_parts("amount").alias("amount")
    )


def region_totals(amounts: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Sales by cleaned region over the customer file as delivered (fan-out kept)."""
    labels = shoppers.select("customer_id", clean_label("region").alias("Region"))
    per_customer = totals_by(amounts, "customer_id")
    return _label_totals(per_customer, labels, "customer_id", "Region", "SaleAmount").drop("amount")


def sales_by_region(receipts: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Total sales by cleaned customer region, largest first, ties by Region.

    Each sale counts once per matching customer row, so a customer delivered twice
    counts twice; unmatched sales and null regions drop out.
    """
    return sort_desc(region_totals(sale_amounts(receipts), shoppers), "SaleAmount", ["Region"])


def sales_by_region_deduped(receipts: DataFrame, shoppers: DataFrame) -> DataFrame:
    """As :func:`sales_by_region` over the first row per customer id."""
    first = keep_first(
        shoppers.select("customer_id", "region", "landed_at", "src_file", "src_line"),
        "customer_id",
    )
    return sort_desc(region_totals(sale_amounts(receipts), first), "SaleAmount", ["Region"])


def category_totals(amounts: DataFrame, goods: DataFrame) -> DataFrame:
    labels = goods.select("product_id", null_if_missing("category").alias("Category"))
    per_product = totals_by(amounts, "product_id")
    return _label_totals(per_product, labels, "product_id", "Category", "SaleAmount").drop("amount")


def sales_by_category(receipts: DataFrame, goods: DataFrame) -> DataFrame:
    """Total sales by category exactly as written in the product file (not cleaned),
    largest first, ties by Category."""
    return sort_desc(category_totals(sale_amounts(receipts), goods), "SaleAmount", ["Category"])


def name_totals(amounts: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Sales per customer Name as written, also in exact parts (``amount``); namesakes merge, missing names drop out."""
    labels = shoppers.select("customer_id", null_if_missing("name").alias("Name"))
    per_customer = totals_by(amounts, "customer_id")
    return _label_totals(per_customer, labels, "customer_id", "Name", "SaleAmount")


def top_customers(receipts: DataFrame, shoppers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customer names with the highest sales, ties by Name."""
    return top_n(name_totals(sale_amounts(receipts), shoppers), "SaleAmount", ["Name"], n).drop("amount")


def concentration(totals: DataFrame, n: int = 5) -> DataFrame:
    """Share of the revenue earned by the top ``n`` names of :func:`name_totals`.

    The top-n total and the grand total are two aggregates over the same grouped
    rows, stacked and folded into one row (no cross join).  Empty input gives one
    row of zeros.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    leaders = top_n(totals, "SaleAmount", ["Name"], n).agg(sum_parts("amount").alias("top"))
    everyone = totals.agg(sum_parts("amount").alias("all"))
    folded = leaders.unionByName(everyone, allowMissingColumns=True).agg(
        F.coalesce(parts_value(sum_parts("top")), F.lit(0.0)).alias("top_revenue"),
        F.coalesce(parts_value(sum_parts("all")), F.lit(0.0)).alias("total_revenue"),
    )
    return folded.select(
        F.lit(n).cast("int").alias("top_n"),
        "top_revenue",
        "total_revenue",
        percent_of_total("top_revenue", "total_revenue").alias("share_pct"),
    )


def revenue_concentration(receipts: DataFrame, shoppers: DataFrame, n: int = 5) -> DataFrame:
    """Top-n names' revenue as a percentage of the revenue of all named, matched
    customers."""
    return concentration(name_totals(sale_amounts(receipts), shoppers), n)
