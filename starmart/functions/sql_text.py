"""The cleaning and parsing rules as DuckDB SQL text.

The reports state their results as SQL over the raw tables as well, so that a
second engine can recompute them; these templates express the same rules as the
Spark column functions.  Each takes the SQL of the input expression.
"""

from __future__ import annotations

from starmart.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing(x: str) -> str:
    """True when null or exactly a missing token."""
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def nullify(x: str) -> str:
    """Null for missing tokens."""
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def title(x: str) -> str:
    return (
        rf"array_to_string(list_transform(regexp_extract_all({x}, '\p{{L}}+|\P{{L}}+'), "
        r"lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def label(x: str) -> str:
    """Missing tokens null, stripped, empty null, letter runs title-cased."""
    s = strip(nullify(x))
    return f"(CASE WHEN {s} <> '' THEN {title(s)} END)"


def number(x: str) -> str:
    """Stripped text read as a plain signed decimal number (double), else null."""
    s = strip(x)
    return (
        rf"(CASE WHEN regexp_full_match({s}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def money(x: str) -> str:
    """As :func:`number`, as an exact DECIMAL(18,2)."""
    return f"CAST({number(x)} AS DECIMAL(18,2))"


def date(x: str) -> str:
    """Stripped text read as yyyy-M-d, M/d/yyyy or yyyy-M-d H:mm:ss, else null."""
    s = strip(x)
    return (
        f"CAST(COALESCE(TRY_STRPTIME({s}, '%Y-%m-%d'), TRY_STRPTIME({s}, '%m/%d/%Y'), "
        f"TRY_STRPTIME({s}, '%Y-%m-%d %H:%M:%S')) AS DATE)"
    )


def first_arrival(table: str, key: str) -> str:
    """Rows of ``table`` reduced to the first arrival per key."""
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY landed_at, src_file, src_line) = 1)"
    )


def prepared_sales() -> str:
    return (
        "(SELECT transaction_id AS TransactionID, "
        f"{date('sale_date')} AS SaleDate, customer_id AS CustomerID, "
        "product_id AS ProductID, store_id AS StoreID, campaign_id AS CampaignID, "
        f"{number('sale_amount')} AS SaleAmount FROM {first_arrival('receipts', 'transaction_id')})"
    )


def prepared_customers() -> str:
    return (
        f"(SELECT customer_id AS CustomerID, {nullify('name')} AS Name, "
        f"{label('region')} AS Region, {date(nullify('join_date'))} AS JoinDate "
        f"FROM {first_arrival('shoppers', 'customer_id')})"
    )


def prepared_runs() -> str:
    return (
        "(SELECT run_id AS RunID, "
        f"{date('run_date')} AS RunDate, line_id AS LineID, product_id AS ProductID, "
        f"{label('shift_name')} AS ShiftName, "
        f"CAST(round_even({number('units_produced')}, 0) AS INTEGER) AS UnitsProduced, "
        f"CAST(round_even({number('defect_units')}, 0) AS INTEGER) AS DefectUnits, "
        f"COALESCE({number('downtime_minutes')}, 0.0) AS DowntimeMinutes, "
        f"{number('defect_rate_pct')} AS DefectRatePct "
        f"FROM {first_arrival('batch_runs', 'run_id')})"
    )


def prepared_lines() -> str:
    return (
        f"(SELECT line_id AS LineID, {label('line_name')} AS LineName, "
        f"{label('plant')} AS Plant, capacity_units_per_hour AS CapacityUnitsPerHour "
        "FROM prod_lines)"
    )


def prepared_food_products() -> str:
    return (
        f"(SELECT product_id AS ProductID, {label('product_name')} AS ProductName, "
        f"{label('category')} AS Category, {number('batch_size_kg')} AS BatchSizeKg, "
        "shelf_life_days AS ShelfLifeDays FROM food_products)"
    )
