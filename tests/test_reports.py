"""Report semantics on hand-built raw rows: fan-out, null rules, shares, rates.

All customer names, regions and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from starmart.plans import production, sales

T0 = dt.datetime(2024, 1, 1)
RECEIPTS = (
    "transaction_id bigint, sale_date string, customer_id bigint, product_id bigint, store_id bigint, "
    "campaign_id bigint, sale_amount string, src_file string, src_line bigint, landed_at timestamp_ntz"
)
SHOPPERS = (
    "customer_id bigint, name string, region string, join_date string, src_file string, "
    "src_line bigint, landed_at timestamp_ntz"
)


def _receipts(spark, rows):
    return spark.createDataFrame(
        [(i, "2024-01-01", c, 1, 1, None, a, "s.csv", i, T0) for i, (c, a) in enumerate(rows)], RECEIPTS
    )


def _shoppers(spark, rows):
    return spark.createDataFrame(
        [(c, n, r, "2020-01-01", "c.csv", i, T0 + dt.timedelta(minutes=i)) for i, (c, n, r) in enumerate(rows)],
        SHOPPERS,
    )


def test_duplicate_customer_counts_twice_unless_deduped(spark):
    receipts = _receipts(spark, [(1, "10.00")])
    shoppers = _shoppers(spark, [(1, "Ann", "east "), (1, "Ann", "EAST")])
    assert [tuple(r) for r in sales.sales_by_region(receipts, shoppers).collect()] == [("East", 20.0)]
    assert [tuple(r) for r in sales.sales_by_region_deduped(receipts, shoppers).collect()] == [("East", 10.0)]


def test_region_groups_drop_unmatched_and_missing(spark):
    receipts = _receipts(spark, [(1, "?"), (2, "5"), (None, "7"), (3, "9"), (4, "1e1")])
    shoppers = _shoppers(spark, [(1, "A", "North"), (2, "B", "N/A"), (4, "D", " north\t")])
    got = [tuple(r) for r in sales.sales_by_region(receipts, shoppers).collect()]
    assert got == [("North", 10.0)]


def test_namesakes_merge_in_top_customers(spark):
    receipts = _receipts(spark, [(1, "5"), (2, "6"), (3, "4")])
    shoppers = _shoppers(spark, [(1, "Kim", "A"), (2, "Kim", "B"), (3, "Lee", "C")])
    assert [tuple(r) for r in sales.top_customers(receipts, shoppers, 1).collect()] == [("Kim", 11.0)]


def test_concentration_leaves_out_orphan_sales(spark):
    receipts = _receipts(spark, [(1, "60"), (2, "40"), (99, "100")])
    shoppers = _shoppers(spark, [(1, "A", "x"), (2, "B", "y")])
    row = sales.revenue_concentration(receipts, shoppers, 1).first()
    assert (row["top_n"], row["top_revenue"], row["total_revenue"], row["share_pct"]) == (1, 60.0, 100.0, 60.0)
    empty = sales.revenue_concentration(receipts.limit(0), shoppers, 5).first()
    assert (empty["top_revenue"], empty["total_revenue"], empty["share_pct"]) == (0.0, 0.0, 0.0)


def test_unweighted_and_weighted_defect_rates(spark):
    runs = spark.createDataFrame(
        [(1, 5000, 100, 10, 10.0), (2, 5000, 900, 0, 0.0)],
        "RunID bigint, ProductID bigint, UnitsProduced int, DefectUnits int, DefectRatePct double",
    )
    products = spark.createDataFrame([(5000, "Bakery")], "ProductID bigint, Category string")
    assert production.defect_rate_by_category(runs, products).first()["AvgDefectRatePct"] == 5.0
    assert production.weighted_defect_rate_by_category(runs, products).first()["DefectRatePct"] == 1.0


def test_insights_text(spark):
    units = spark.createDataFrame([("Line A", 1234567)], "LineName string, UnitsProduced bigint")
    rates = spark.createDataFrame([("Frozen", 3.0)], "Category string, AvgDefectRatePct double")
    downtime = spark.createDataFrame([("Night", 29854.5)], "ShiftName string, TotalDowntimeMinutes double")
    rows = [tuple(r) for r in production.production_insights(units, rates, downtime).collect()]
    assert rows == [
        ("Highest-volume line", "Line A", "1,234,567 units"),
        ("Highest avg defect rate category", "Frozen", "3.0%"),
        ("Highest downtime shift", "Night", "29,854 minutes"),
    ]
    none = production.production_insights(units.limit(0), rates, downtime).collect()
    assert [r["Metric"] for r in none] == ["Highest avg defect rate category", "Highest downtime shift"]
