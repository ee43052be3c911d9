"""Report, history and line jobs on small deliveries with results worked out by hand.

All people, products, runs and amounts below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.numbers import parse_number
from starmart.operators.constraints import Reference, foreign_key_violations
from starmart.plans import explore, history, jobs, loads, run_hours, sales
from starmart.plans.warehouse import create_star, qualified, recreate_table, stage
from starmart.plans.workspace import new_run_folder
from starmart.sources.tables import RAW_SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


SHOPPERS = [
    (1, "Ann", "east", "2020-01-01", "a", 1, day(0)),
    (1, "Ann", " EAST", "2020-01-01", "b", 1, day(10)),
    (2, "Bo", "west", "2021-01-01", "a", 2, day(0)),
    (2, "Bo", "north", "2021-01-01", "b", 2, day(40)),
]
GOODS = [(7, "Tea-One", "Tea", "100"), (8, "Pot-One", None, "700")]
RECEIPTS = [
    (1, "2024-01-05", 1, 7, 3, None, "10.50", "s", 1, day(5)),
    (2, "2024-02-20", 2, 8, 3, 1, "20", "s", 2, day(50)),
    (3, "2024-01-06", 2, 7, None, 1, "?", "s", 3, day(6)),
    (4, "2024-01-07", 99, 7, 4, 1, "5", "s", 4, day(7)),
    (1, "2024-02-01", 1, 7, 3, None, "11", "t", 1, day(60)),
    (2, "2024-02-20", 2, 8, 3, 1, "20.00", "t", 2, day(60)),
]


@pytest.fixture(scope="module")
def raw(spark):
    tables = {"shoppers": SHOPPERS, "goods": GOODS, "receipts": RECEIPTS}
    return {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in tables.items()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def csv_rows(path: str) -> list[list[str]]:
    found = []
    for name in sorted(glob.glob(f"{path}/*.csv")):
        with open(name, newline="") as f:
            found += list(csv.reader(f))[1:]
    return found


@pytest.mark.parametrize("deduped,east", [(False, "43.0"), (True, "21.5")])
def test_sales_report_files(spark, raw, tmp_path, deduped, east):
    for name, df in raw.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    shapes, paths = jobs.sales_report_job(spark, str(tmp_path), f"{tmp_path}/out", deduped)
    assert rows(shapes) == [("customers", 4, 7), ("products", 2, 4), ("sales", 6, 10)]
    regions = [["East", east], ["West", "40.0"]] + [["North", "40.0"]] * (not deduped)
    assert sorted(csv_rows(paths["region"])) == sorted(regions)
    assert csv_rows(paths["category"]) == [["Tea", "26.5"]]
    top, paths = jobs.extended_sales_report_job(spark, str(tmp_path), f"{tmp_path}/more", 1, deduped)
    assert rows(top) == [("Bo", 40.0 if deduped else 80.0)]
    assert csv_rows(paths["top_customers"]) == [["Bo", "40.0" if deduped else "80.0"]]


def test_corrections_replace_stored_sales_once(spark, raw):
    db = loads.new_star_database(spark, "corrected")
    create_star(spark, db, sales.SALES_STAR)
    recreate_table(spark, db, history.REPLACED_SALES)
    stage(sales.prepare_receipts(raw["receipts"]), new_run_folder(spark, "first")).write.insertInto(f"{db}.fact_sales")
    corrections = history.apply_sales_corrections(spark, db, raw["receipts"])
    fact = spark.table(f"{db}.fact_sales")
    assert rows(history.monthly_effect(fact, corrections)) == [
        ("2024-01", 0, 15.5, 5.0, -10.5), ("2024-02", 1, 20.0, 31.0, 11.0)]
    before = rows(fact)
    assert history.apply_sales_corrections(spark, db, raw["receipts"]).count() == 0
    assert rows(spark.table(f"{db}.fact_sales")) == before
    assert [r["SaleAmount"] for r in spark.table(f"{db}.replaced_sales").collect()] == [10.5]


def test_sales_belong_to_the_version_valid_on_their_date(spark, raw):
    db = loads.new_star_database(spark, "versions")
    got = history.customer_history_job(spark, db, raw["shoppers"], raw["receipts"])
    assert rows(got.select("CustomerID", "version", "Region", "valid_to", "sales", "SaleAmount")) == [
        (1, 1, "East", None, 1, 10.5), (2, 1, "West", day(40), 1, 0.0), (2, 2, "North", None, 1, 20.0)]
    assert got.select("CustomerKey").distinct().count() == 3


def test_retention_counts_calendar_months(spark):
    d = dt.date
    facts = spark.createDataFrame(
        [(1, d(2024, 1, 31)), (1, d(2024, 2, 1)), (1, d(2024, 2, 2)), (2, d(2024, 1, 1)), (9, d(2024, 1, 1)), (1, None)],
        "CustomerID bigint, SaleDate date",
    )
    known = spark.createDataFrame([(1,), (1,), (2,)], "CustomerID bigint")
    assert rows(explore.customer_retention(facts, known)) == [("2024-01", 0, 2, 2, 100.0), ("2024-01", 1, 1, 2, 50.0)]


def test_chart_data_labels_and_means(spark):
    df = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0), (2.5, None), (None, 9.0)], "x double, y double")
    assert rows(explore.chart_data(df, "x", "y")) == [("x", "y", "2.5", None), ("x", "y", "3", 1.5)]


def test_unreadable_values_name_the_commonest(spark):
    df = spark.createDataFrame([("?", "2024-01-01"), ("-", None), ("5", "NA"), (None, "2024-01-02")], "n string, d string")
    readers = {"n": parse_number, "d": parse_date}
    assert rows(explore.unreadable_values(df, "t", readers)) == [("t", "d", 2, 0, None), ("t", "n", 3, 2, "-")]
    assert rows(explore.unreadable_values(df.limit(0), "t", readers)) == [("t", "d", 0, 0, None), ("t", "n", 0, 0, None)]


def test_line_hours_and_effectiveness(spark):
    runs = spark.createDataFrame(
        [(1, 1, dt.date(2024, 3, 1), 810, 81, 60.0), (2, 1, dt.date(2024, 3, 1), 5, 0, 0.0), (3, None, None, 5, 0, 0.0)],
        "RunID bigint, LineID bigint, RunDate date, UnitsProduced int, DefectUnits int, DowntimeMinutes double",
    )
    clock = spark.createDataFrame(
        [
            (1, "2024-3-1 20:00:00", " 3/2/2024 6:00", "c", 1, day(0)),
            (1, "2024-3-1 20:00:00", "2024-03-02 09:00:00", "c", 9, day(1)),
            (2, "2024-03-01 10:00:00", "2024-03-01 09:00:00", "c", 2, day(0)),
        ],
        "run_id bigint, started_at string, ended_at string, src_file string, src_line bigint, landed_at timestamp_ntz",
    )
    lines = spark.createDataFrame([(1, "A", 100), (2, "Idle", 50)], "LineID bigint, LineName string, CapacityUnitsPerHour int")
    timed = run_hours.timed_runs(runs, clock)
    used = rows(run_hours.capacity_utilization(timed, lines))
    assert used == [(1, "A", 1, 1, 810, 10.0, pytest.approx(81.0)), (2, "Idle", 0, 0, 0, 0.0, None)]
    (line,) = rows(run_hours.line_effectiveness(timed, lines))
    assert line[:3] == (1, "2024-03", "A") and line[3:] == pytest.approx((90.0, 90.0, 90.0, 72.9))


def test_defect_alarm_needs_more_than_three_sigma(spark):
    quiet = [(dt.date(2024, 1 + i % 11, 1), 1, 1.0 + i % 2) for i in range(220)]
    runs = spark.createDataFrame(quiet + [(dt.date(2024, 12, 1), 1, 9.0)] * 5, "RunDate date, ProductID bigint, DefectRatePct double")
    products = spark.createDataFrame([(1, "Bakery")], "ProductID bigint, Category string")
    got = run_hours.defect_alarms(runs, products)
    assert [r["month"] for r in got.where("alarm").collect()] == ["2024-12"]
    values = [r[2] for r in runs.collect()]
    centre = sum(values) / len(values)
    sigma = (sum((v - centre) ** 2 for v in values) / (len(values) - 1)) ** 0.5
    december = got.where("alarm").first()
    assert (december["centre_pct"], december["limit_pct"]) == pytest.approx((centre, centre + 3 * sigma / 5**0.5))


def test_stored_keys_let_spark_split_a_hot_customer(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    facts = spark.range(0, 200_000, 1, 8).select("id", F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("CustomerID"))
    keys = stage(spark.range(1000).select(F.col("id").alias("customer_id")), new_run_folder(spark, "keys"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        orphans = foreign_key_violations(facts, "id", [Reference("CustomerID", keys, "customer_id", unique=True)])
        orphans.collect()
        assert "skew=true" in orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


LINES = [(1, "mix line 01", "north ", 100), (2, "Pack Line 02", "North", 50)]
FOODS = [(5, "Pie", "frozen", "10", 30), (6, "Jam", "Pantry", "n/a", 300)]
RUNS = [
    (1, "2024-01-05", 1, 5, " night", "1200.0", "12", "10.5", "1.00", "r", 1, day(5)),
    (2, "2024-01-05", 2, 6, "Day", "900", "?", None, "2.50", "r", 2, day(5)),
    (3, "2024-01-06", None, 6, "DAY", "100", "1", "4", "3.50", "r", 3, day(6)),
    (4, "2024-01-06", 9, 6, "Day", "7777", "1", "99", "9", "r", 4, day(6)),  # no such line
    (1, "2024-01-05", 1, 5, "Night", "5", "5", "5", "5", "s", 1, day(9)),  # sent again
]


def test_production_csv_files_to_insight_summary(spark, tmp_path):
    for name, table in (("prod_lines", LINES), ("food_products", FOODS), ("batch_runs", RUNS)):
        columns = [c.split()[0] for c in RAW_SCHEMAS[name].split(", ")]
        (tmp_path / name).mkdir()
        for part, order in enumerate((columns, columns[::-1])):  # two files with different column orders
            with open(tmp_path / name / f"{part}.csv", "w", newline="") as f:
                writer = csv.DictWriter(f, order)
                writer.writeheader()
                for row in table[part::2]:
                    writer.writerow({c: v.isoformat() if isinstance(v, dt.datetime) else v for c, v in zip(columns, row)})
    db = loads.new_star_database(spark, "production_csv")
    reports, summary = jobs.production_csv_to_report_job(spark, str(tmp_path), db, f"{tmp_path}/out")
    assert rows(reports) == sorted(
        [
            ("line", "Mix Line 01", 1200.0), ("line", "Pack Line 02", 900.0), ("category", "Frozen", 1.0), ("category", "Pantry", 3.0),
            ("shift", "Night", 10.5), ("shift", "Day", 4.0),
        ],
        key=str,
    )
    assert csv_rows(summary) == [
        ["Highest-volume line", "Mix Line 01", "1,200 units"],
        ["Highest avg defect rate category", "Pantry", "3.0%"],
        ["Highest downtime shift", "Night", "10 minutes"],
    ]
    assert [(r["RunID"], r["reason"]) for r in spark.table(qualified(db, "quarantined_runs")).collect()] == [(4, "line unknown")]
    (tmp_path / "batch_runs/short.csv").write_text("run_id\n8\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        jobs.production_csv_to_report_job(spark, str(tmp_path), db, f"{tmp_path}/out")
