"""Column expressions used by the loaders and reports."""

from starmart.functions.text import (
    MISSING_TOKENS,
    clean_label,
    is_missing,
    null_if_missing,
    strip_space,
    title_letter_runs,
)
from starmart.functions.numbers import (
    DECIMAL_TEXT_PATTERN,
    MONEY_TYPE,
    exact_parts,
    minus_parts,
    number_text,
    parse_decimal,
    parts_value,
    sum_parts,
    parse_number,
    round_half_away,
    round_half_even,
    to_int_half_even,
)
from starmart.functions.dates import (
    DEFAULT_DATE_FORMATS,
    parse_date,
    quarter_label,
    sale_year,
    tenure_years,
    year_month,
)
from starmart.functions.measures import (
    PRICE_TIER_BOUNDS,
    PRICE_TIER_LABELS,
    format_count,
    format_percent,
    percent_of_total,
    price_tier,
)

__all__ = [
    "MISSING_TOKENS",
    "clean_label",
    "is_missing",
    "null_if_missing",
    "strip_space",
    "title_letter_runs",
    "DECIMAL_TEXT_PATTERN",
    "MONEY_TYPE",
    "exact_parts",
    "minus_parts",
    "number_text",
    "parse_decimal",
    "parts_value",
    "sum_parts",
    "parse_number",
    "round_half_away",
    "round_half_even",
    "to_int_half_even",
    "DEFAULT_DATE_FORMATS",
    "parse_date",
    "quarter_label",
    "sale_year",
    "tenure_years",
    "year_month",
    "PRICE_TIER_BOUNDS",
    "PRICE_TIER_LABELS",
    "format_count",
    "format_percent",
    "percent_of_total",
    "price_tier",
]
