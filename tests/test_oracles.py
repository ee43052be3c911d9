"""Queries against their DuckDB restatements over the same raw tables."""

from __future__ import annotations

import pytest

from starmart.plans import jobs, loads, production_reports, profiling, sales_reports
from tests.oracle_compare import duckdb_rows, mismatches

CASES = [
    (sales_reports.run_sales_by_region, sales_reports.SALES_BY_REGION_SQL),
    (sales_reports.run_sales_by_region_deduped, sales_reports.SALES_BY_REGION_DEDUPED_SQL),
    (sales_reports.run_sales_by_category, sales_reports.SALES_BY_CATEGORY_SQL),
    (sales_reports.run_top_customers, sales_reports.TOP_CUSTOMERS_SQL),
    (sales_reports.run_revenue_concentration, sales_reports.REVENUE_CONCENTRATION_SQL),
    (sales_reports.run_group_sum_known_keys, sales_reports.GROUP_SUM_KNOWN_KEYS_SQL),
    (sales_reports.run_group_sum, sales_reports.GROUP_SUM_SQL),
    (sales_reports.run_group_avg, sales_reports.GROUP_AVG_SQL),
    (sales_reports.run_grand_total, sales_reports.GRAND_TOTAL_SQL),
    (sales_reports.run_lookup_join_fanout, sales_reports.LOOKUP_JOIN_FANOUT_SQL),
    (sales_reports.run_coerce_numeric, sales_reports.COERCE_NUMERIC_SQL),
    (sales_reports.run_coerce_date, sales_reports.COERCE_DATE_SQL),
    (sales_reports.run_normalize_text, sales_reports.NORMALIZE_TEXT_SQL),
    (sales_reports.run_dedupe_keep_first, sales_reports.DEDUPE_KEEP_FIRST_SQL),
    (sales_reports.run_primary_key_check, sales_reports.PRIMARY_KEY_CHECK_SQL),
    (sales_reports.run_foreign_key_check, sales_reports.FOREIGN_KEY_CHECK_SQL),
    (sales_reports.run_sale_period, sales_reports.SALE_PERIOD_SQL),
    (sales_reports.run_chart_series, sales_reports.CHART_SERIES_SQL),
    (sales_reports.run_sales_by_year_quarter, sales_reports.SALES_BY_YEAR_QUARTER_SQL),
    (sales_reports.run_sales_by_store, sales_reports.SALES_BY_STORE_SQL),
    (sales_reports.run_unmatched_sales, sales_reports.UNMATCHED_SALES_SQL),
    (sales_reports.run_monthly_sales_trend, sales_reports.MONTHLY_SALES_TREND_SQL),
    (sales_reports.run_sales_by_price_tier, sales_reports.SALES_BY_PRICE_TIER_SQL),
    (sales_reports.run_tenure_years, sales_reports.TENURE_YEARS_SQL),
    (sales_reports.run_price_tier, sales_reports.PRICE_TIER_SQL),
    (production_reports.run_star_join, production_reports.STAR_JOIN_SQL),
    (production_reports.run_units_by_line, production_reports.UNITS_BY_LINE_SQL),
    (production_reports.run_units_by_plant, production_reports.UNITS_BY_PLANT_SQL),
    (production_reports.run_defect_rate_by_category, production_reports.DEFECT_RATE_BY_CATEGORY_SQL),
    (production_reports.run_weighted_defect_rate_by_category, production_reports.WEIGHTED_DEFECT_RATE_BY_CATEGORY_SQL),
    (production_reports.run_downtime_by_shift, production_reports.DOWNTIME_BY_SHIFT_SQL),
    (production_reports.run_downtime_by_line_and_shift, production_reports.DOWNTIME_BY_LINE_AND_SHIFT_SQL),
    (production_reports.run_round_measure, production_reports.ROUND_MEASURE_SQL),
    (production_reports.run_fill_missing_downtime, production_reports.FILL_MISSING_DOWNTIME_SQL),
    (production_reports.run_derive_defect_rate, production_reports.DERIVE_DEFECT_RATE_SQL),
    (loads.run_prepare_customers, loads.PREPARE_CUSTOMERS_SQL),
    (loads.run_prepare_goods, loads.PREPARE_GOODS_SQL),
    (loads.run_prepare_receipts, loads.PREPARE_RECEIPTS_SQL),
    (loads.run_prepare_lines, loads.PREPARE_LINES_SQL),
    (loads.run_prepare_food_products, loads.PREPARE_FOOD_PRODUCTS_SQL),
    (loads.run_prepare_production_runs, loads.PREPARE_PRODUCTION_RUNS_SQL),
    (loads.run_merge_new_customers, loads.MERGE_NEW_CUSTOMERS_SQL),
    (loads.run_verify_row_counts, loads.VERIFY_ROW_COUNTS_SQL),
    (profiling.run_row_count, profiling.ROW_COUNT_SQL),
    (profiling.run_dataset_shapes, profiling.DATASET_SHAPES_SQL),
    (profiling.run_duplicate_row_count, profiling.DUPLICATE_ROW_COUNT_SQL),
    (profiling.run_preview_rows, profiling.PREVIEW_ROWS_SQL),
    (profiling.run_late_arrival_profile, profiling.LATE_ARRIVAL_PROFILE_SQL),
    (profiling.run_correction_profile, profiling.CORRECTION_PROFILE_SQL),
    (profiling.run_numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (profiling.run_missing_value_profile, profiling.MISSING_VALUE_PROFILE_SQL),
    (production_reports.run_conform_to_schema, production_reports.CONFORM_TO_SCHEMA_SQL),
    (jobs.run_warehouse_units_by_line, production_reports.UNITS_BY_LINE_SQL),
    (jobs.run_downtime_by_shift_sql, production_reports.DOWNTIME_BY_SHIFT_SQL),
    (production_reports.run_defect_rate_by_shift, production_reports.DEFECT_RATE_BY_SHIFT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, folder_name, run, sql):
    folder = f"{data_dir}/{folder_name}"
    df = run(spark, folder)
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns
    assert mismatches(df.collect(), expected) == []
