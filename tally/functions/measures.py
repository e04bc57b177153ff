"""Typing of the tally table's text measures.

Every column of the tally table arrives as text. A *count* is text that,
once surrounding white space is removed, is an optional sign followed by
ASCII digits and fits in 64 bits; anything else ('1.5', '3e2', 'NA',
full-width digits, empty text) is NULL. All helpers return Spark Column
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tally day is exactly eight ASCII digits read as yyyyMMdd.
TALLY_DAY_PATTERN = r"^[0-9]{8}\z"
# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: str | Column) -> Column:
    """Text to a 64-bit count, or NULL when the text is not a whole number.

    Surrounding Unicode white space is dropped. Spark's string-to-bigint
    `try_cast` then accepts one optional sign and ASCII digits only, and gives
    NULL on overflow or any other text ('1.5', '3e2', 'NA', full-width digits,
    ''), whatever the session's ANSI setting. As it also drops control
    characters at the ends, the first and last characters are looked at too.
    No regular expression runs on ordinary values.
    """
    text = strip_white_space(c)
    first, last = F.substring(text, 1, 1), F.substring(text, -1, 1)
    plain = last.between("0", "9") & (first.between("0", "9") | first.isin("+", "-"))
    return F.when(plain, text.try_cast("bigint"))


def parse_tally_day(c: str | Column) -> Column:
    """Text 'yyyymmdd' to a date; NULL unless eight digits form a real date."""
    col = _col(c)
    return F.when(col.rlike(TALLY_DAY_PATTERN), F.try_to_date(col, "yyyyMMdd"))




def _is_white(ch: Column) -> Column:
    return (ch != "") & (F.instr(F.lit(UNICODE_WHITE_SPACE), ch) > 0)


def starts_with_white_space(c: str | Column) -> Column:
    return _is_white(F.substring(_col(c), 1, 1))


def ends_with_white_space(c: str | Column) -> Column:
    return _is_white(F.substring(_col(c), -1, 1))


def strip_white_space(c: str | Column) -> Column:
    """The text without leading and trailing Unicode white space.

    The pattern only runs on values that start or end with white space.
    """
    col = _col(c)
    return F.when(
        starts_with_white_space(col) | ends_with_white_space(col),
        F.regexp_replace(col, r"(?U)^\s+|\s+$", ""),
    ).otherwise(col)


def is_blank(c: str | Column) -> Column:
    """Empty or only Unicode white space; the pattern runs only on values opening with white space."""
    col = _col(c)
    return F.when(starts_with_white_space(col), col.rlike(r"(?U)^\s+$")).otherwise(col == "")


def is_padded(c: str | Column) -> Column:
    """Not blank, with Unicode white space at the start or the end."""
    col = _col(c)
    return (starts_with_white_space(col) | ends_with_white_space(col)) & ~is_blank(col)


def enrolments(generated: Column, rejected: Column) -> Column:
    """Applications of a tally row: generated plus rejected, NULL if either is."""
    return generated + rejected


def percentage(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double; NULL for a 0 or NULL divisor."""
    return F.when(
        denominator != 0,
        numerator.cast("double") * F.lit(100.0) / denominator.cast("double"),
    )


def share_sum(condition: Column, value: Column) -> Column:
    """Sum of value over rows meeting condition; other rows add 0.

    A row whose condition is NULL (for example a NULL gender) adds 0, as the
    segment share reports count it outside the segment.
    """
    return F.sum(F.when(condition, value).otherwise(F.lit(0)))


def age_bucket(age: Column) -> Column:
    """Ten-year bucket 0..9 of a parsed age, 90 and over in 9; NULL if unknown or negative."""
    return F.when(age >= 0, F.least(F.floor(age / 10), F.lit(9)).cast("int"))
