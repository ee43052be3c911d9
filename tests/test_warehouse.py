"""Star definition and loading: bad loads are refused and change nothing.

The customer, product and sale rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.operators.constraints import key_tallies
from starmart.plans import production, sales
from starmart.plans.loads import load_sales_with_quarantine, new_star_database
from starmart.plans.warehouse import (
    TableSpec,
    append_checked,
    bucket_count,
    conform,
    create_star,
    drop_star,
    list_tables,
    load_star,
    qualified,
    recreate_table,
)


@pytest.fixture()
def star_db(spark):
    db = new_star_database(spark, "test_sales")
    create_star(spark, db, sales.SALES_STAR)
    return db


def _customers(spark, rows):
    return spark.createDataFrame(rows, "CustomerID bigint, Name string, Region string, JoinDate date")


def test_create_star_describes_declared_columns(spark, star_db):
    rows = create_star(spark, star_db, sales.SALES_STAR).collect()
    fact = [r for r in rows if r["table_name"] == "fact_sales"]
    assert [r["column_name"] for r in sorted(fact, key=lambda r: r["ordinal"])] == [
        "TransactionID", "SaleDate", "CustomerID", "ProductID", "StoreID", "CampaignID", "SaleAmount"]
    refs = {r["column_name"]: r["references"] for r in fact}
    assert refs["CustomerID"] == "dim_customers.CustomerID" and refs["SaleAmount"] is None
    assert [r["column_name"] for r in rows if r["primary_key"]] == ["CustomerID", "ProductID", "TransactionID"]
    assert sorted(r[0] for r in list_tables(spark, star_db).collect()) == [
        "dim_customers", "dim_products", "fact_sales"]


def test_extended_fact_is_partitioned_but_described_in_declared_order(spark):
    db = new_star_database(spark, "test_extended")
    rows = create_star(spark, db, sales.EXTENDED_SALES_STAR).collect()
    fact = {r["column_name"]: r["ordinal"] for r in rows if r["table_name"] == "fact_sales"}
    assert fact["sale_year"] == 8 and fact["sale_quarter"] == 9
    assert spark.table(qualified(db, "fact_sales")).columns[-1] == "sale_year"


@pytest.mark.parametrize(
    "rows",
    [
        [(1, "a", "East", None), (1, "b", "West", None)],
        [(None, "a", "East", None)],
    ],
    ids=["repeated key", "null key"],
)
def test_bad_primary_key_stores_nothing(spark, star_db, rows):
    spec = sales.DIM_CUSTOMERS
    assert append_checked(spark, star_db, spec, _customers(spark, rows)) > 0
    assert spark.table(qualified(star_db, spec.name)).count() == 0


def test_second_load_is_rejected(spark, star_db):
    spec = sales.DIM_CUSTOMERS
    good = _customers(spark, [(1, "a", "East", dt.date(2020, 1, 1)), (2, "b", None, None)])
    assert append_checked(spark, star_db, spec, good) == 0
    assert append_checked(spark, star_db, spec, good) == 2
    assert spark.table(qualified(star_db, spec.name)).count() == 2


def test_orphan_reference_is_refused_but_null_reference_loads(spark, star_db):
    append_checked(spark, star_db, sales.DIM_CUSTOMERS, _customers(spark, [(1, "a", "East", None)]))
    products = spark.createDataFrame([(7, "p", "c", 1.0)], "ProductID bigint, ProductName string, Category string, UnitPrice double")
    append_checked(spark, star_db, sales.DIM_PRODUCTS, products)
    schema = "TransactionID bigint, SaleDate date, CustomerID bigint, ProductID bigint, StoreID bigint, CampaignID bigint, SaleAmount double"
    orphan = spark.createDataFrame([(10, None, 1, 7, 1, None, 5.0), (11, None, 99, 7, 1, None, 5.0)], schema)
    assert append_checked(spark, star_db, sales.FACT_SALES, orphan) == 1
    assert spark.table(qualified(star_db, "fact_sales")).count() == 0
    nulls = spark.createDataFrame([(10, None, None, 7, 1, None, 5.0), (12, None, 1, None, 1, None, 1.0)], schema)
    assert append_checked(spark, star_db, sales.FACT_SALES, nulls) == 0
    assert spark.table(qualified(star_db, "fact_sales")).count() == 2


def test_load_report_marks_fail_and_goes_on(spark, star_db):
    prepared = {
        "dim_customers": _customers(spark, [(1, "a", "East", None), (1, "a", "East", None)]),
        "dim_products": spark.createDataFrame([(7, "p", "c", 1.0)], "ProductID bigint, ProductName string, Category string, UnitPrice double"),
        "fact_sales": spark.createDataFrame([(10, None, None, 7, 1, None, 5.0)], "TransactionID bigint, SaleDate date, CustomerID bigint, ProductID bigint, StoreID bigint, CampaignID bigint, SaleAmount double"),
    }
    rows = {r["table_name"]: r for r in load_star(spark, star_db, sales.SALES_STAR, prepared).collect()}
    assert rows["dim_customers"]["status"] == "FAIL" and rows["dim_customers"]["violations"] == 2
    assert rows["dim_products"]["status"] == "PASS"
    assert rows["fact_sales"]["status"] == "PASS" and rows["fact_sales"]["actual_rows"] == 1


def test_drop_star_is_safe_to_repeat(spark, star_db):
    assert drop_star(spark, star_db, sales.SALES_STAR).count() == 0
    assert drop_star(spark, star_db, sales.SALES_STAR).count() == 0


def test_recreate_table_removes_rows(spark):
    db = new_star_database(spark, "test_recreate")
    create_star(spark, db, production.PRODUCTION_STAR)
    lines = spark.createDataFrame([(1, "L", "P", 10)], "LineID bigint, LineName string, Plant string, CapacityUnitsPerHour int")
    append_checked(spark, db, production.DIM_LINES, lines)
    again = recreate_table(spark, db, production.DIM_LINES)
    assert again.count() == 0
    assert [f.simpleString() for f in again.schema.fields] == [
        "LineID:bigint", "LineName:string", "Plant:string", "CapacityUnitsPerHour:int"]


def test_conform_rounds_nothing_and_casts_strictly(spark):
    df = spark.createDataFrame([("1", "x", "P", "10")], "LineID string, LineName string, Plant string, CapacityUnitsPerHour string")
    assert conform(df, production.DIM_LINES).first()["LineID"] == 1


def test_orphan_sales_are_set_aside_with_their_reason(spark, star_db):
    ids = [(1, 1, 1), (2, -1, 1), (3, 1, 9), (4, 8, 9), (5, None, 1), (6, None, 9), (7, None, None)]
    day = dt.date(2024, 1, 2)
    facts = spark.createDataFrame(
        [(t, day, c, p, 1, None, 2.5) for t, c, p in ids],
        "TransactionID bigint, SaleDate date, CustomerID bigint, ProductID bigint, StoreID bigint, "
        "CampaignID bigint, SaleAmount double",
    )
    products = spark.createDataFrame([(1, "Cup", "Home", 2.5)], "ProductID bigint, ProductName string, Category string, UnitPrice double")
    prepared = {"dim_customers": _customers(spark, [(1, "a", "East", None)]), "dim_products": products, "fact_sales": facts}
    aside = load_sales_with_quarantine(spark, star_db, prepared)
    assert {r["TransactionID"]: r["reason"] for r in aside.collect()} == {
        2: "customer unknown", 3: "product unknown", 4: "customer and product unknown", 6: "product unknown"}
    assert sorted(r[0] for r in spark.table(qualified(star_db, "fact_sales")).select("TransactionID").collect()) == [1, 5, 7]


def test_append_reads_stored_keys_in_place(spark):
    db = new_star_database(spark, "buckets")
    spec = TableSpec("facts", (("id", "bigint"), ("year", "int"), ("v", "string")), partition_by=("year",), bucketed=True)
    recreate_table(spark, db, spec)
    offer = lambda *ids: append_checked(spark, db, spec, spark.createDataFrame([(i, 2000 + i % 2, "x") for i in ids], "id bigint, year int, v string"))
    assert [offer(*range(50)), offer(50, 49), offer(*range(50, 60))] == [0, 1, 0]
    stored = spark.table(qualified(db, "facts"))
    assert sorted(r["id"] for r in stored.collect()) == list(range(60))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        new = spark.range(100)
        plan = key_tallies(new, "id", (), stored, bucket_count(spark, db, spec))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1  # only the new rows move


def test_conform_rounds_fractions_to_even(spark):
    spec = TableSpec("t", (("n", "int"), ("m", "bigint"), ("x", "double")))
    given = spark.createDataFrame([(2.5, "7", -1.5), (1.5, None, 3.0), (None, "1", -2.5)], "x double, m string, n double")
    assert [tuple(r) for r in conform(given, spec).collect()] == [(-2, 7, 2.5), (3, None, 1.5), (-2, 1, None)]
