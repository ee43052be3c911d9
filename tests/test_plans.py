"""Plan shape: reports stay JVM-side, prune their scans and pre-aggregate."""

from __future__ import annotations

from starmart.plans import production, production_reports, sales_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_report_prunes_columns_and_runs_no_python(spark, sf001):
    plan = _plan(sales_reports.run_sales_by_region(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<customer_id:bigint,sale_amount:string>" in plan
    assert "ReadSchema: struct<customer_id:bigint,region:string>" in plan


def test_region_report_aggregates_before_joining(spark, sf001):
    plan = _plan(sales_reports.run_sales_by_region(spark, sf001))
    # Partial aggregates run on both sides of the customer join.
    assert plan.count("HashAggregate") >= 4


def test_production_report_has_no_python_and_top_n(spark, sf001):
    runs = production_reports.prepared_runs(spark, sf001)
    df = production.production_insights(
        production.units_by_line(runs, production_reports.prepared_lines(spark, sf001)),
        production.defect_rate_by_category(runs, production_reports.prepared_food_products(spark, sf001)),
        production.downtime_by_shift(runs),
    )
    plan = _plan(df)
    assert "EvalPython" not in plan
    assert "TakeOrderedAndProject" in plan


def test_insights_query_writes_and_reads_back_three_lines(spark, sf001):
    rows = production_reports.run_production_insights(spark, sf001).collect()
    assert [r["Metric"] for r in rows] == [
        "Highest-volume line", "Highest avg defect rate category", "Highest downtime shift"]


def test_first_arrival_reads_only_needed_columns(spark, sf001):
    plan = _plan(sales_reports.run_foreign_key_check(spark, sf001))
    assert "sale_amount" not in plan and "sale_date" not in plan


def test_reports_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                (
                    sales_reports.run_sales_by_region(spark, sf001).collect(),
                    sales_reports.run_revenue_concentration(spark, sf001).collect(),
                    production_reports.run_downtime_by_shift(spark, sf001).collect(),
                )
            )
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    from starmart.plans import loads, profiling

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(
                (
                    sorted(map(tuple, production_reports.prepared_runs(spark, odd_dir).collect())),
                    sorted(map(tuple, sales_reports.run_coerce_numeric(spark, odd_dir).collect())),
                    sorted(map(tuple, sales_reports.run_coerce_date(spark, odd_dir).collect())),
                    sorted(map(tuple, profiling.run_numeric_summary(spark, odd_dir).collect())),
                    sorted(map(tuple, loads.run_prepare_food_products(spark, odd_dir).collect())),
                )
            )
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_reference_check_scans_the_fact_once(spark, sf001):
    plan = _plan(sales_reports.run_foreign_key_check(spark, sf001))
    assert plan.count("receipts.parquet") == 1
