"""Delimited records from tables of raw text lines.

Feed files often land as raw lines (file name, physical line number, text)
before anyone parses them. This module turns such lines into records and
fields with Spark expressions only:

* `single_line_records`: every non-empty line is one record.
* `multi_line_records`: a quoted field may hold line breaks, so a record can
  span lines. Whether a line starts inside a quoted field depends on every
  line before it in the file; that is a prefix scan. Each line is summarised
  as a map of the two quote states {outside, inside} at its start to the state
  at its end, and these maps compose associatively. The scan runs in two
  levels: inside fixed-size blocks of lines, then across the (few) block
  summaries of a file, so a huge file is spread over many tasks instead of
  being sorted in one.
* `split_fields`: counts fields with the quoting rules and extracts values
  with Spark's CSV parser (`from_csv`), leaving malformed records with their
  raw text in `corrupt_record`.

Quoting rules: a field that opens with the quote character runs to its
closing quote; inside, a doubled quote stands for one quote and delimiters
and line breaks are literal. A quote elsewhere in a field is literal. A
carriage return before a line feed belongs to the line break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Lines per block of the two-level prefix scan; a block is sorted within one task.
DEFAULT_BLOCK_LINES = 1 << 20

CORRUPT_COLUMN = "corrupt_record"


def _class_escape(ch: str) -> str:
    return "\\" + ch if ch in "\\]^-[" else ch


def _regex_escape(ch: str) -> str:
    return "\\" + ch if ch in "\\.^$|?*+()[]{}" else ch


def open_quote_pattern(delimiter: str = ",", quote: str = '"') -> str:
    """Java regex: a line read from a field start ends inside an unclosed quoted field."""
    d, q = _class_escape(delimiter), _class_escape(quote)
    dr, qr = _regex_escape(delimiter), _regex_escape(quote)
    quoted_body = f"[^{q}]*+(?:{qr}{qr}[^{q}]*+)*+"
    closed = f"{qr}{quoted_body}{qr}[^{d}]*+"
    unquoted = f"[^{q}{d}][^{d}]*+"
    return f"^(?:(?:{closed}|{unquoted}|){dr})*+{qr}{quoted_body}\\z"


def quoted_section_pattern(delimiter: str = ",", quote: str = '"') -> str:
    """Java regex: a quoted section opening a field, up to its closing quote or the end."""
    q = _class_escape(quote)
    dr, qr = _regex_escape(delimiter), _regex_escape(quote)
    return f"(^|{dr}){qr}[^{q}]*+(?:{qr}{qr}[^{q}]*+)*+(?:{qr}|\\z)"


def field_count(record: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """Number of fields of a record under the quoting rules (an int).

    The pattern only runs on records that hold a quote.
    """
    stripped = F.regexp_replace(record, quoted_section_pattern(delimiter, quote), "$1")
    unquoted = F.when(record.contains(quote), stripped).otherwise(record)
    return F.size(F.split(unquoted, _regex_escape(delimiter), -1)).cast("int")


def _without_cr(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def single_line_records(
    lines: DataFrame,
    text_col: str = "line",
    file_col: str = "file_name",
    line_col: str = "line_no",
    crlf: bool = False,
) -> DataFrame:
    """Each non-empty line is a record: (file, line, record); empty lines are skipped.

    With crlf, a carriage return at the end of a line is part of its line break.
    """
    record = _without_cr(F.col(text_col)) if crlf else F.col(text_col)
    return lines.where(record != "").select(
        F.col(file_col).alias("file_name"), F.col(line_col).alias("line_no"), record.alias("record")
    )


def _xor(a: Column, b: Column) -> Column:
    return a != b


def _odd(n: Column) -> Column:
    return (n % 2) == 1


def _prefix_states(
    df: DataFrame, keys: Sequence[str], order: str, o_out: str, o_in: str, prefix: str
) -> DataFrame:
    """Quote state before each row for both segment start states, by map composition.

    A row maps the state at its start to the state at its end: (o_out, o_in)
    are its end states when it starts outside or inside a quote. Equal end
    states make it a constant map; (True, False) makes it a flip. With f the
    running count of flips and u = value XOR parity(f) stamped on constant rows,
    the state after a row is coalesce(last u, start) XOR parity(f).

    Adds `<prefix>before_out` / `<prefix>before_in` (state before the row when
    the segment starts outside / inside) and `<prefix>u`, `<prefix>f` used to
    summarise the segment.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flip = (F.col(o_out) & ~F.col(o_in)).cast("int")
    f_incl = F.sum(flip).over(upto)
    df = df.withColumn(f"{prefix}flip", flip).withColumn(f"{prefix}f", f_incl)
    df = df.withColumn(
        f"{prefix}u",
        F.when(F.col(o_out) == F.col(o_in), _xor(F.col(o_out), _odd(F.col(f"{prefix}f")))),
    )
    last_u = F.last(f"{prefix}u", ignorenulls=True).over(before)
    f_excl = F.col(f"{prefix}f") - F.col(f"{prefix}flip")
    return (
        df.withColumn(f"{prefix}last_u", last_u)
        .withColumn(
            f"{prefix}before_out",
            _xor(F.coalesce(F.col(f"{prefix}last_u"), F.lit(False)), _odd(f_excl)),
        )
        .withColumn(
            f"{prefix}before_in",
            _xor(F.coalesce(F.col(f"{prefix}last_u"), F.lit(True)), _odd(f_excl)),
        )
    )


def _segment_summary(
    df: DataFrame, keys: Sequence[str], order: str, prefix: str, *extra: Column
) -> DataFrame:
    """End states of each segment for both start states (a composed two-state map).

    `extra` aggregates are computed in the same pass and kept.
    """
    summary = df.groupBy(*keys).agg(
        F.max_by(F.col(f"{prefix}u"), F.when(F.col(f"{prefix}u").isNotNull(), F.col(order))).alias("u"),
        F.sum(f"{prefix}flip").alias("flips"),
        *extra,
    )
    extra_names = [c for c in summary.columns if c not in (*keys, "u", "flips")]
    return summary.select(
        *keys,
        *extra_names,
        _xor(F.coalesce(F.col("u"), F.lit(False)), _odd(F.col("flips"))).alias("end_out"),
        _xor(F.coalesce(F.col("u"), F.lit(True)), _odd(F.col("flips"))).alias("end_in"),
    )


def _block_of(line_no: Column, block_lines: int) -> Column:
    return F.floor((line_no - 1) / F.lit(block_lines)).cast("bigint")


def _record_lines(lines: DataFrame) -> DataFrame:
    """Adds `inside` and `record_line` (first line of the line's record) to blocked lines.

    Both are prefix scans over the file and are computed in one pass: inside
    each (file, block) segment for both possible block start states, then
    across block summaries (one row per block). The summaries are joined back
    on (file, block); the lines are already partitioned that way, and Spark's
    adaptive execution broadcasts the summaries when their measured size is
    small.
    `first_line`, the file's first non-empty line, comes from the same block summaries.
    Input columns: file_name, block, line_no, o_out, o_in, nonempty.
    """
    keys = ["file_name", "block"]
    local = _prefix_states(lines, keys, "line_no", "o_out", "o_in", "l_")
    upto = Window.partitionBy(*keys).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    opens_if_out = ~F.col("l_before_out") & F.col("nonempty")
    opens_if_in = ~F.col("l_before_in") & F.col("nonempty")
    local = local.withColumn(
        "ls_out", F.max(F.when(opens_if_out, F.col("line_no"))).over(upto)
    ).withColumn("ls_in", F.max(F.when(opens_if_in, F.col("line_no"))).over(upto))

    blocks = _segment_summary(
        local,
        keys,
        "line_no",
        "l_",
        F.max(F.when(opens_if_out, F.col("line_no"))).alias("last_out"),
        F.max(F.when(opens_if_in, F.col("line_no"))).alias("last_in"),
        F.min(F.when(F.col("nonempty"), F.col("line_no"))).alias("first_line"),
    )
    scanned = _prefix_states(blocks, ["file_name"], "block", "end_out", "end_in", "b_")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = scanned.select(
        *keys,
        F.col("b_before_out").alias("block_starts_inside"),
        F.max(
            F.when(F.col("b_before_out"), F.col("last_in")).otherwise(F.col("last_out"))
        ).over(earlier).alias("carry_start"),
        F.min("first_line").over(Window.partitionBy("file_name")).alias("first_line"),
    )
    joined = local.join(carried, keys)
    inside = F.col("block_starts_inside")
    return joined.select(
        "file_name",
        "line_no",
        "raw",
        "nonempty",
        F.when(inside, F.col("l_before_in")).otherwise(F.col("l_before_out")).alias("inside"),
        F.coalesce(
            F.when(inside, F.col("ls_in")).otherwise(F.col("ls_out")), F.col("carry_start")
        ).alias("record_line"),
        "first_line",
    )


def multi_line_records(
    lines: DataFrame,
    text_col: str = "text",
    file_col: str = "file_name",
    line_col: str = "line_no",
    delimiter: str = ",",
    quote: str = '"',
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """Records whose quoted fields may span lines: (file_name, line_no, record, n_lines, is_first).

    is_first marks each file's first record: a file starts outside any quote, so its first
    non-empty line always opens that record. line_no is the record's first physical line. The record text is the file
    text from its first character up to the line break that ends it; inner
    line breaks are kept as written ("\\r\\n" stays). Empty lines outside
    quotes are skipped.

    The text of the lines is shuffled once, by (file, block), for both
    prefix scans; only narrow flags go through the per-block summaries. Lines
    are then grouped by record: the lines of a record sit next to each other
    in a block, so the map-side partial aggregation assembles nearly every
    record before that second shuffle.
    """
    if block_lines < 1:
        raise ValueError("block_lines must be at least 1")
    pattern = open_quote_pattern(delimiter, quote)
    body = _without_cr(F.col(text_col))
    base = lines.select(
        F.col(file_col).alias("file_name"),
        F.col(line_col).alias("line_no"),
        F.col(text_col).alias("raw"),
        body.rlike(pattern).alias("o_out"),
        F.concat(F.lit(quote), body).rlike(pattern).alias("o_in"),
        (body != "").alias("nonempty"),
        _block_of(F.col(line_col), block_lines).alias("block"),
    )
    owned = _record_lines(base).where(F.col("inside") | F.col("nonempty"))
    return (
        owned.groupBy("file_name", "record_line")
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "raw"))).alias("parts"),
            F.count(F.lit(1)).alias("n_lines"),
            F.bool_or(F.col("record_line") == F.col("first_line")).alias("is_first"),
        )
        .select(
            "file_name",
            F.col("record_line").alias("line_no"),
            _without_cr(F.array_join(F.col("parts.raw"), "\n")).alias("record"),
            F.col("n_lines").cast("int").alias("n_lines"),
            "is_first",
        )
    )


def first_record_lines(
    lines: DataFrame, text_col: str, file_col: str = "file_name", line_col: str = "line_no"
) -> DataFrame:
    """(file_name, first_line): each file's first non-empty line, where its first record starts.

    A file starts outside any quote and empty lines are skipped, so the first
    non-empty line always opens the first record. One row per file.
    """
    body = _without_cr(F.col(text_col))
    return (
        lines.where(body != "")
        .groupBy(F.col(file_col).alias("file_name"))
        .agg(F.min(line_col).alias("first_line"))
    )


def mark_first_record(records: DataFrame, firsts: DataFrame, out: str = "is_header") -> DataFrame:
    """Flags each file's first record, given `first_record_lines` of the same lines.

    The per-file table has one row per file and is joined back; it is built
    from the raw lines, so the record assembly is not evaluated twice.
    """
    return (
        records.join(firsts, "file_name", "left")
        .withColumn(out, F.coalesce(F.col("line_no") == F.col("first_line"), F.lit(False)))
        .drop("first_line")
    )


def string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def ddl(schema: StructType) -> str:
    """DDL text of a flat schema with every name back-quoted (hyphens and spaces allowed)."""
    return ", ".join(
        f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields
    )


def split_fields(
    records: DataFrame,
    names: Sequence[str],
    delimiter: str = ",",
    quote: str = '"',
    record_col: str = "record",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Binds each record's fields by position to `names`, all as text.

    Output columns: `keep`, the named fields, `n_fields` and `corrupt_record`.
    A record with other than len(names) fields is malformed: its fields are
    NULL and corrupt_record holds its raw text; otherwise corrupt_record is
    NULL. Values have quoting undone and white space kept; an empty field is
    NULL. Only well-formed records reach the CSV parser.
    """
    schema = string_schema(names)
    options = {"sep": delimiter, "quote": quote, "escape": quote, "mode": "PERMISSIVE"}
    rec = F.col(record_col)
    counted = records.withColumn("n_fields", field_count(rec, delimiter, quote))
    well_formed = F.col("n_fields") == F.lit(len(names))
    parsed = counted.select(
        *keep,
        "n_fields",
        F.when(~well_formed, rec).alias(CORRUPT_COLUMN),
        F.when(well_formed, F.from_csv(rec, ddl(schema), options)).alias("_fields"),
    )
    # The fields come out of a one-row generator: filters on them stay above
    # it, so Catalyst cannot copy the CSV parse into every predicate that
    # reads a field, and each record is parsed once.
    generated = parsed.select(*keep, "n_fields", CORRUPT_COLUMN, F.inline(F.array("_fields")))
    return generated.select(*keep, *[F.col(f"`{n}`") for n in names], "n_fields", CORRUPT_COLUMN)
