"""DataFrame operators shared by the loaders and the reports."""

from starmart.operators.dedupe import keep_first
from starmart.operators.aggregates import (
    exact_total,
    exact_mean,
    grand_total,
    group_avg,
    group_sum,
    group_sum_known_keys,
    sort_desc,
    top_n,
)
from starmart.operators.constraints import (
    check_keys,
    count_violations,
    foreign_key_violations,
    primary_key_violations,
)
from starmart.operators.ranking import exact_quantiles, smallest_prefix_reaching
from starmart.operators.sketches import frequent_items

__all__ = [
    "keep_first",
    "exact_total",
    "exact_mean",
    "grand_total",
    "group_avg",
    "group_sum",
    "group_sum_known_keys",
    "sort_desc",
    "top_n",
    "check_keys",
    "count_violations",
    "exact_quantiles",
    "smallest_prefix_reaching",
    "frequent_items",
    "foreign_key_violations",
    "primary_key_violations",
]
