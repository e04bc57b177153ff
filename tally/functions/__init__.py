"""Column expressions shared by the reports: count parsing, tally dates, ratios."""

from tally.functions.measures import (
    age_bucket,
    enrolments,
    is_blank,
    is_padded,
    parse_count,
    parse_tally_day,
    percentage,
    share_sum,
    strip_white_space,
)

__all__ = [
    "age_bucket",
    "enrolments",
    "is_blank",
    "is_padded",
    "parse_count",
    "parse_tally_day",
    "percentage",
    "share_sum",
    "strip_white_space",
]
