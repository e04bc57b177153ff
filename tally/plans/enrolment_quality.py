"""Data-quality checks on the tally table: dirty values, copies and hierarchy conflicts.

The report suite trusts names and counts as they are; these checks show where
that trust fails: missing or padded values, measures that are not counts,
malformed dates, exact repeated rows, district and postal-code names shared
between parents, and state names that differ only in case or white space.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import is_blank, is_padded, parse_count, parse_tally_day, strip_white_space
from tally.plans.enrolment_reports import over_enrolments
from tally.plans.sql import count_sql, tally_day_sql
from tally.sources.tables import ENROLMENT_COLUMNS

# Columns of the tally table that hold counts.
COUNT_COLUMNS = ("age", "generated", "rejected", "mobile_number", "email_id")
# The period tally days are expected in, inclusive.
PERIOD_START = dt.date(2015, 1, 1)
PERIOD_END = dt.date(2016, 12, 31)
# Words of 64 bits in the filter that finds rows without a copy, a power of two.
FILTER_WORDS = 1 << 20


def value_quality_profile(enrolments: DataFrame) -> DataFrame:
    """Per column: NULL, blank, padded and (for count columns) not-a-count values.

    One single-row aggregate per column, unioned. Each branch's Parquet scan
    reads only its own column, so the table's bytes are read once in total,
    and each branch compiles to a small code-generated stage.
    """
    parts = []
    for c in ENROLMENT_COLUMNS:
        v = F.col(c)
        not_count = (
            F.count_if(v.isNotNull() & parse_count(v).isNull())
            if c in COUNT_COLUMNS
            else F.lit(None).cast("bigint")
        )
        parts.append(
            enrolments.select(c).agg(
                F.lit(c).alias("column_name"),
                F.count_if(v.isNull()).alias("n_null"),
                F.count_if(is_blank(v)).alias("n_blank"),
                F.count_if(is_padded(v)).alias("n_padded"),
                not_count.alias("n_not_count"),
            )
        )
    profile = parts[0]
    for part in parts[1:]:
        profile = profile.unionByName(part)
    return profile


def _value_quality_sql() -> str:
    parts = []
    for c in ENROLMENT_COLUMNS:
        not_count = (
            f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {count_sql(c)} IS NULL) AS BIGINT)"
            if c in COUNT_COLUMNS
            else "CAST(NULL AS BIGINT)"
        )
        parts.append(
            f"SELECT '{c}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
            f"CAST(count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS BIGINT) AS n_blank, "
            f"CAST(count(*) FILTER (WHERE NOT regexp_full_match({c}, '\\s*') "
            f"AND regexp_matches({c}, '^\\s|\\s$')) AS BIGINT) AS n_padded, "
            f"{not_count} AS n_not_count FROM enrolments"
        )
    return " UNION ALL ".join(parts)


VALUE_QUALITY_PROFILE_SQL = _value_quality_sql()


def with_repeat_flag(enrolments: DataFrame) -> DataFrame:
    """The table's columns and `may_repeat`, which is false only for rows that occur once.

    Hashes that occur more than once set bits in at most FILTER_WORDS broadcast words, whatever
    the table's size. So most rows without a copy need no shuffle to be told apart; the others
    are still to be compared column by column.
    """
    word = F.pmod("hash", F.lit(FILTER_WORDS)).alias("word")
    # The hash's six highest bits, which `word` doesn't use.
    bit = F.shiftrightunsigned("hash", 58).cast("int").alias("bit")
    row_hash = F.xxhash64(*ENROLMENT_COLUMNS).alias("hash")
    repeated = enrolments.select(row_hash).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bits = repeated.select(word, bit).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    rows = enrolments.select(*ENROLMENT_COLUMNS, row_hash).select(*ENROLMENT_COLUMNS, word, bit)
    may_repeat = F.coalesce(F.getbit("bits", "bit") == 1, F.lit(False)).alias("may_repeat")
    return rows.join(F.broadcast(bits), "word", "left").select(*ENROLMENT_COLUMNS, may_repeat)


def duplicate_tally_rows(enrolments: DataFrame) -> DataFrame:
    """Rows occurring more than once (all thirteen columns equal, NULL equal to NULL).

    A group of copies, however large, is combined map-side before the shuffle.
    """
    return (
        with_repeat_flag(enrolments)
        .where("may_repeat")
        .groupBy(*ENROLMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


DUPLICATE_TALLY_ROWS_SQL = f"""
SELECT {', '.join(ENROLMENT_COLUMNS)}, CAST(count(*) AS BIGINT) AS n_copies
FROM enrolments GROUP BY ALL HAVING count(*) >= 2"""


def deduplicated_enrolments(enrolments: DataFrame) -> DataFrame:
    """The tally table with exact repeated rows removed; values unchanged."""
    rows = with_repeat_flag(enrolments)
    once = rows.where("NOT may_repeat").select(*ENROLMENT_COLUMNS)
    return once.union(rows.where("may_repeat").select(*ENROLMENT_COLUMNS).distinct())


DEDUPLICATED_ENROLMENTS_SQL = f"SELECT DISTINCT {', '.join(ENROLMENT_COLUMNS)} FROM enrolments"


def district_name_collisions(enrolments: DataFrame) -> DataFrame:
    """District names used under two or more states, with the sorted state list."""
    pairs = (
        enrolments.select("state", "district")
        .where(F.col("state").isNotNull() & F.col("district").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("district")
        .agg(
            F.count(F.lit(1)).alias("n_states"),
            F.sort_array(F.collect_list("state")).alias("states"),
        )
        .where(F.col("n_states") >= 2)
    )


DISTRICT_NAME_COLLISIONS_SQL = """
SELECT district, CAST(count(DISTINCT state) AS BIGINT) AS n_states, list_sort(list(DISTINCT state)) AS states
FROM enrolments WHERE state IS NOT NULL AND district IS NOT NULL
GROUP BY district HAVING count(DISTINCT state) >= 2"""


def pincode_state_conflicts(enrolments: DataFrame) -> DataFrame:
    """Six-digit postal codes recorded under two or more states."""
    rows = enrolments.select("pincode", "state").where(
        F.col("pincode").rlike(r"^[0-9]{6}\z") & F.col("state").isNotNull()
    )
    return (
        rows.groupBy("pincode")
        .agg(
            F.count_distinct("state").alias("n_states"),
            F.sort_array(F.collect_set("state")).alias("states"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_states") >= 2)
    )


PINCODE_STATE_CONFLICTS_SQL = """
SELECT pincode, CAST(count(DISTINCT state) AS BIGINT) AS n_states, list_sort(list(DISTINCT state)) AS states,
       CAST(count(*) AS BIGINT) AS n_rows
FROM enrolments WHERE regexp_full_match(pincode, '[0-9]{6}') AND state IS NOT NULL
GROUP BY pincode HAVING count(DISTINCT state) >= 2"""


def sub_district_parent_conflicts(enrolments: DataFrame) -> DataFrame:
    """Sub-district names found under two or more (state, district) pairs."""
    triples = enrolments.select("state", "district", "sub_district").where(
        F.col("state").isNotNull() & F.col("district").isNotNull() & F.col("sub_district").isNotNull()
    )
    return (
        triples.groupBy("sub_district")
        .agg(F.count_distinct("state", "district").alias("n_parents"))
        .where(F.col("n_parents") >= 2)
    )


SUB_DISTRICT_PARENT_CONFLICTS_SQL = """
SELECT sub_district, CAST(count(DISTINCT (state, district)) AS BIGINT) AS n_parents
FROM enrolments WHERE state IS NOT NULL AND district IS NOT NULL AND sub_district IS NOT NULL
GROUP BY sub_district HAVING count(DISTINCT (state, district)) >= 2"""


def state_name_variants(enrolments: DataFrame) -> DataFrame:
    """State values equal after trimming white space and lower-casing, two or more per name."""
    states = enrolments.select("state").where(F.col("state").isNotNull())
    return (
        states.withColumn(
            "normalised_state", F.lower(strip_white_space("state"))
        )
        .groupBy("normalised_state")
        .agg(
            F.sort_array(F.collect_set("state")).alias("variants"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.size("variants") >= 2)
    )


def invalid_tally_dates(
    enrolments: DataFrame,
    period_start: dt.date = PERIOD_START,
    period_end: dt.date = PERIOD_END,
) -> DataFrame:
    """Rows per date kind: missing, malformed, out_of_period or valid."""
    day = parse_tally_day("date")
    kind = (
        F.when(F.col("date").isNull() | (F.col("date") == ""), "missing")
        .when(day.isNull(), "malformed")
        .when((day < F.lit(period_start)) | (day > F.lit(period_end)), "out_of_period")
        .otherwise("valid")
    )
    return enrolments.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("n_rows"))


INVALID_TALLY_DATES_SQL = f"""
SELECT CASE WHEN date IS NULL OR date = '' THEN 'missing'
            WHEN {tally_day_sql('date')} IS NULL THEN 'malformed'
            WHEN {tally_day_sql('date')} < DATE '{PERIOD_START}'
              OR {tally_day_sql('date')} > DATE '{PERIOD_END}' THEN 'out_of_period'
            ELSE 'valid' END AS kind,
       CAST(count(*) AS BIGINT) AS n_rows
FROM enrolments GROUP BY 1"""


def measure_parse_failures_by_state(enrolments: DataFrame) -> DataFrame:
    """Per state: rows whose generated or rejected text is not a count, and rows with a NULL measure."""
    g, r = F.col("generated"), F.col("rejected")
    return enrolments.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(g.isNotNull() & parse_count(g).isNull()).alias("bad_generated"),
        F.count_if(r.isNotNull() & parse_count(r).isNull()).alias("bad_rejected"),
        F.count_if(g.isNull() | r.isNull()).alias("null_measure"),
    )


MEASURE_PARSE_FAILURES_BY_STATE_SQL = f"""
SELECT state, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE generated IS NOT NULL AND {count_sql('generated')} IS NULL) AS BIGINT) AS bad_generated,
       CAST(count(*) FILTER (WHERE rejected IS NOT NULL AND {count_sql('rejected')} IS NULL) AS BIGINT) AS bad_rejected,
       CAST(count(*) FILTER (WHERE generated IS NULL OR rejected IS NULL) AS BIGINT) AS null_measure
FROM enrolments GROUP BY state"""


def typed_enrolments(enrolments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The tally table with the date and counts typed and the original text of bad values kept.

    Columns named in `keep` come first, as they are.
    """
    gen, rej = parse_count("generated"), parse_count("rejected")
    return enrolments.select(
        *keep,
        parse_tally_day("date").alias("tally_day"),
        "registrar", "private_agency", "state", "district", "sub_district", "pincode", "gender",
        parse_count("age").alias("age_n"),
        gen.alias("generated_n"),
        rej.alias("rejected_n"),
        parse_count("mobile_number").alias("mobile_n"),
        parse_count("email_id").alias("email_n"),
        (gen + rej).alias("enrolments_n"),
        F.col("date").alias("raw_date"),
        F.col("generated").alias("raw_generated"),
        F.col("rejected").alias("raw_rejected"),
    )


TYPED_ENROLMENTS_SQL = f"""
SELECT {tally_day_sql('date')} AS tally_day, registrar, private_agency, state, district, sub_district,
       pincode, gender, {count_sql('age')} AS age_n, {count_sql('generated')} AS generated_n,
       {count_sql('rejected')} AS rejected_n, {count_sql('mobile_number')} AS mobile_n,
       {count_sql('email_id')} AS email_n,
       {count_sql('generated')} + {count_sql('rejected')} AS enrolments_n,
       date AS raw_date, generated AS raw_generated, rejected AS raw_rejected
FROM enrolments"""


value_quality_profile_at = over_enrolments(value_quality_profile)
duplicate_tally_rows_at = over_enrolments(duplicate_tally_rows)
deduplicated_enrolments_at = over_enrolments(deduplicated_enrolments)
district_name_collisions_at = over_enrolments(district_name_collisions)
pincode_state_conflicts_at = over_enrolments(pincode_state_conflicts)
sub_district_parent_conflicts_at = over_enrolments(sub_district_parent_conflicts)
state_name_variants_at = over_enrolments(state_name_variants)
invalid_tally_dates_at = over_enrolments(invalid_tally_dates)
measure_parse_failures_by_state_at = over_enrolments(measure_parse_failures_by_state)
typed_enrolments_at = over_enrolments(typed_enrolments)

STATE_NAME_VARIANTS_SQL = """
SELECT lower(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS normalised_state,
       list_sort(list(DISTINCT state)) AS variants, CAST(count(*) AS BIGINT) AS n_rows
FROM enrolments WHERE state IS NOT NULL GROUP BY 1 HAVING count(DISTINCT state) >= 2"""
