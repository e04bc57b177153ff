"""Declared layouts of the two delivered feeds and their parsing into typed fields.

A layout names the columns (bound by position), the delimiter and quote
character, whether each file starts with a header record and whether quoted
fields may span lines. `parse_lines` turns a table of raw lines into one row
per record with the declared columns, the record's field count and the
`corrupt_record` error column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.sources.records import (
    CORRUPT_COLUMN,
    DEFAULT_BLOCK_LINES,
    first_record_lines,
    mark_first_record,
    multi_line_records,
    single_line_records,
    split_fields,
)
from tally.sources.tables import ENROLMENT_COLUMNS

# Declared columns of the annual business survey, in field order.
SURVEY_COLUMNS = (
    "Year",
    "Industry_aggregation_NZSIOC",
    "Industry_code_NZSIOC",
    "Industry_name_NZSIOC",
    "Units",
    "Variable_code",
    "Variable_name",
    "Variable_category",
    "Value",
    "Industry_code_ANZSIC06",
)

# Decimal text: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Whole-number text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class Layout:
    """How a feed's files are laid out."""

    dataset: str
    columns: tuple[str, ...]
    text_col: str
    delimiter: str = ","
    quote: str = '"'
    header: bool = False
    multi_line: bool = False
    types: Mapping[str, str] = field(default_factory=dict)
    # Whether a carriage return at the end of a single-line record belongs to its line break.
    crlf: bool = False

    def typed(self, types: Mapping[str, str]) -> "Layout":
        return replace(self, types=dict(types))


ENROLMENT_FEED = Layout("enrolment_feed", ENROLMENT_COLUMNS, text_col="line")
SURVEY = Layout("enterprise_survey", SURVEY_COLUMNS, text_col="text", header=True, multi_line=True)
SURVEY_TYPED = SURVEY.typed({"Year": "int", "Value": "double"})


def typed_value(value: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, valid) for text declared with a simple type; NULL text is valid."""
    t = type_name.strip().lower()
    if t == "string":
        return value, F.lit(True)
    if t in ("int", "integer", "bigint", "long"):
        target = "int" if t in ("int", "integer") else "bigint"
        typed = value.try_cast(target)
        return typed, value.isNull() | (value.rlike(INTEGER_PATTERN) & typed.isNotNull())
    if t in ("double", "float") or t.startswith("decimal"):
        target = "double" if t in ("double", "float") else t
        typed = value.try_cast(target)
        if t == "float":
            typed = typed.cast("float")
        return typed, value.isNull() | (value.rlike(DECIMAL_PATTERN) & typed.isNotNull())
    if t == "boolean":
        low = F.lower(value)
        return low == "true", value.isNull() | low.isin("true", "false")
    if t == "date":
        typed = F.try_to_date(value, "yyyy-MM-dd")
        return typed, value.isNull() | typed.isNotNull()
    if t == "timestamp":
        typed = F.try_to_timestamp(value)
        return typed, value.isNull() | typed.isNotNull()
    raise ValueError(f"unsupported type: {type_name}")


def records_of(lines: DataFrame, layout: Layout, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """(file_name, line_no, record, n_lines, is_header) for every record of every file."""
    if layout.multi_line:
        recs = multi_line_records(
            lines, text_col=layout.text_col, delimiter=layout.delimiter, quote=layout.quote,
            block_lines=block_lines,
        )
        return recs.withColumn("is_header", F.col("is_first") & F.lit(layout.header)).drop("is_first")
    recs = single_line_records(lines, text_col=layout.text_col, crlf=layout.crlf).withColumn(
        "n_lines", F.lit(1)
    )
    if layout.header:
        return mark_first_record(recs, first_record_lines(lines, layout.text_col))
    return recs.withColumn("is_header", F.lit(False))


def parse_records(records: DataFrame, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
    """Binds records to the layout's columns; malformed records keep only their raw text.

    A record is malformed when its field count differs from the layout's or a
    non-empty typed field does not read as its type. Output columns: `keep`,
    the declared columns (typed), n_fields and corrupt_record.
    """
    fields = split_fields(
        records, layout.columns, layout.delimiter, layout.quote, keep=(*keep, "record")
    )
    if not layout.types:
        return fields.drop("record")
    valid = F.lit(True)
    typed = {}
    for name in layout.columns:
        value, ok = typed_value(F.col(name), layout.types.get(name, "string"))
        typed[name] = value
        valid = valid & ok
    bad = F.col(CORRUPT_COLUMN).isNotNull() | ~valid
    return fields.select(
        *keep,
        *[F.when(~bad, typed[n]).alias(n) for n in layout.columns],
        "n_fields",
        F.when(bad, F.col("record")).alias(CORRUPT_COLUMN),
    )


def parse_lines(
    lines: DataFrame, layout: Layout, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """One row per data record (headers dropped): file_name, line_no, the declared columns,
    n_fields and corrupt_record (raw text of a malformed record, else NULL)."""
    recs = records_of(lines, layout, block_lines).where(~F.col("is_header"))
    return parse_records(recs, layout, keep=("file_name", "line_no"))
