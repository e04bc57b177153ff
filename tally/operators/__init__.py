"""Composable DataFrame operators: rankings, distinct counts, shares, drill-downs, sketches."""

from tally.operators.ranking import near_top, top_k, top_n_per_group
from tally.operators.counting import (
    count_column_per_key,
    distinct_count_with_null,
    distinct_members,
)
from tally.operators.drilldown import drilldown

__all__ = [
    "count_column_per_key",
    "distinct_count_with_null",
    "distinct_members",
    "drilldown",
    "near_top",
    "top_k",
    "top_n_per_group",
]
