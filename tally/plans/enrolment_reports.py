"""The enrolment report suite: sixteen reports and three companions (numeric top rows,
female rejected drill-down, acceptance by age bucket).

Each report is a function of the tally DataFrame returning a DataFrame;
`<name>_at(spark, base_dir)` runs it over `<base_dir>/enrolments.parquet`.
Measures are text in the table and are typed with `tally.functions`; text
keys are compared exactly (case, white space and Unicode form matter).

Ties are always broken by the key ascending with NULL last, so every ranking
is deterministic. Each report has a reference query (`*_SQL`) stating the
same result in SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import age_bucket, parse_count, percentage, share_sum
from tally.operators import (
    count_column_per_key,
    distinct_count_with_null,
    distinct_members,
    drilldown,
    near_top,
    top_k,
    top_n_per_group,
)
from tally.plans.sql import TYPED_ENROLMENTS_CTE, count_sql, pct_sql
from tally.session import work_dir
from tally.sinks.csv_export import export_csv
from tally.sources.tables import ENROLMENT_COLUMNS, load_enrolments

Report = Callable[[DataFrame], DataFrame]

# Rows kept per agency by the two top-rows reports.
ROWS_PER_AGENCY = 25
# States, districts and drill-down children kept by the top-k reports.
TOP_K = 3
# Default state list of the combined rejected total.
DEFAULT_REJECTED_STATES = ("Avantika Pradesh", "Kesarganj")


def typed_measures(df: DataFrame) -> DataFrame:
    """Adds gen_n, rej_n, enr_n (generated + rejected) and age_n as 64-bit counts."""
    return (
        df.withColumn("gen_n", parse_count("generated"))
        .withColumn("rej_n", parse_count("rejected"))
        .withColumn("enr_n", F.col("gen_n") + F.col("rej_n"))
        .withColumn("age_n", parse_count("age"))
    )


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def over_enrolments(report: Report) -> Callable[[SparkSession, str], DataFrame]:
    """Wraps a report so that it runs over the tally table under a base folder."""

    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return report(load_enrolments(spark, base_dir))

    run.__name__ = f"{report.__name__}_at"
    run.__doc__ = f"Run `{report.__name__}` over <base_dir>/enrolments.parquet."
    return run


# ---------------------------------------------------------------- size and schema


def row_count(enrolments: DataFrame) -> DataFrame:
    """One row, n_rows: every row counts, copies and all-NULL rows included."""
    return enrolments.agg(F.count(F.lit(1)).alias("n_rows"))


ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM enrolments"


def schema_profile(enrolments: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type name, nullability, non-NULL count.

    All counts come from a single aggregate pass; the schema facts are
    literals, so nothing is collected.
    """
    fields = enrolments.schema.fields
    counts = enrolments.agg(
        *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(bool(f.nullable)).alias("nullable"),
                F.col(f"n{i}").cast("bigint").alias("n_non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"'string' AS data_type, true AS nullable, CAST(count({c}) AS BIGINT) AS n_non_null "
    f"FROM enrolments"
    for i, c in enumerate(ENROLMENT_COLUMNS)
)


# ---------------------------------------------------------------- rankings of rows


def _top_rows(enrolments: DataFrame, value: Column, n: int) -> DataFrame:
    """Up to n rows per agency, greatest value first; only rows near the top are sorted."""
    near = near_top(enrolments.select(*ENROLMENT_COLUMNS), ["private_agency"], value, n)
    return top_n_per_group(near, ["private_agency"], [value.desc_nulls_last(), *_asc(*ENROLMENT_COLUMNS)], n)


def top_rows_per_agency_text(
    enrolments: DataFrame, n: int = ROWS_PER_AGENCY
) -> DataFrame:
    """Up to n rows per agency, greatest generated *as text* first ('9' above '100').

    Ties are broken by all thirteen columns ascending, NULL last; rownum is
    the 1-based position. Input columns are returned unchanged.
    """
    return _top_rows(enrolments, F.col("generated"), n)


TOP_ROWS_PER_AGENCY_TEXT_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(ENROLMENT_COLUMNS)},
         CAST(row_number() OVER (PARTITION BY private_agency
              ORDER BY generated DESC NULLS LAST,
              {', '.join(c + ' ASC NULLS LAST' for c in ENROLMENT_COLUMNS)}) AS INTEGER) AS rownum
  FROM enrolments)
WHERE rownum <= {ROWS_PER_AGENCY}"""


def top_rows_per_agency(enrolments: DataFrame, n: int = ROWS_PER_AGENCY) -> DataFrame:
    """Up to n rows per agency, greatest generated *as a number* first ('100' above '9')."""
    return _top_rows(enrolments, parse_count("generated"), n)


TOP_ROWS_PER_AGENCY_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(ENROLMENT_COLUMNS)},
         CAST(row_number() OVER (PARTITION BY private_agency
              ORDER BY {count_sql('generated')} DESC NULLS LAST,
              {', '.join(c + ' ASC NULLS LAST' for c in ENROLMENT_COLUMNS)}) AS INTEGER) AS rownum
  FROM enrolments)
WHERE rownum <= {ROWS_PER_AGENCY}"""


# ---------------------------------------------------------------- hierarchy counts


def rows_per_registrar(enrolments: DataFrame) -> DataFrame:
    """Rows per registrar value; the NULL registrar reports 0 (the column is counted)."""
    return count_column_per_key(enrolments, "registrar", "n_rows")


ROWS_PER_REGISTRAR_SQL = """
SELECT registrar, CAST(count(registrar) AS BIGINT) AS n_rows FROM enrolments GROUP BY registrar"""


def state_count(enrolments: DataFrame) -> DataFrame:
    """Distinct state values, NULL counted as one."""
    return distinct_count_with_null(enrolments, "state", "n_states")


STATE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_states FROM (SELECT DISTINCT state FROM enrolments)"


def districts_per_state(enrolments: DataFrame) -> DataFrame:
    """Distinct non-NULL districts under each state value (NULL state is a row)."""
    return enrolments.groupBy("state").agg(
        F.count_distinct("district").alias("n_districts")
    )


DISTRICTS_PER_STATE_SQL = """
SELECT state, CAST(count(DISTINCT district) AS BIGINT) AS n_districts FROM enrolments GROUP BY state"""


def sub_districts_per_district(enrolments: DataFrame) -> DataFrame:
    """Distinct non-NULL sub-districts per district *name*; namesakes in other states merge."""
    return enrolments.groupBy("district").agg(
        F.count_distinct("sub_district").alias("n_sub_districts")
    )


SUB_DISTRICTS_PER_DISTRICT_SQL = """
SELECT district, CAST(count(DISTINCT sub_district) AS BIGINT) AS n_sub_districts
FROM enrolments GROUP BY district"""


def agencies_per_state(enrolments: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL agencies per state; an empty list when there are none."""
    return distinct_members(enrolments, "state", "private_agency", "agencies")


AGENCIES_PER_STATE_SQL = """
SELECT state,
       coalesce(list_sort(list(DISTINCT private_agency) FILTER (WHERE private_agency IS NOT NULL)),
                []::VARCHAR[]) AS agencies
FROM enrolments GROUP BY state"""


def pincode_count(enrolments: DataFrame) -> DataFrame:
    """Distinct postal codes compared as text, NULL counted as one."""
    return distinct_count_with_null(enrolments, "pincode", "n_pincodes")


PINCODE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_pincodes FROM (SELECT DISTINCT pincode FROM enrolments)"


# ---------------------------------------------------------------- totals and rankings


def _generated_by_state(enrolments: DataFrame) -> DataFrame:
    return enrolments.groupBy("state").agg(
        F.sum(parse_count("generated")).alias("total_generated")
    )


def _by_generated() -> list[Column]:
    return [F.col("total_generated").desc_nulls_last(), F.col("state").asc_nulls_last()]


def generated_per_state(enrolments: DataFrame) -> DataFrame:
    """Cards generated per state, highest first (a global sort of the small aggregate)."""
    return _generated_by_state(enrolments).orderBy(*_by_generated())


GENERATED_PER_STATE_SQL = f"""
SELECT state, CAST(sum({count_sql('generated')}) AS BIGINT) AS total_generated
FROM enrolments GROUP BY state ORDER BY total_generated DESC NULLS LAST, state ASC NULLS LAST"""


def top_states_by_generated(enrolments: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k states with the most cards generated."""
    return top_k(_generated_by_state(enrolments), _by_generated(), k)


TOP_STATES_BY_GENERATED_SQL = GENERATED_PER_STATE_SQL + f" LIMIT {TOP_K}"


def top_districts_by_enrolments(enrolments: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k district *names* with the most enrolments (generated plus rejected)."""
    totals = (
        typed_measures(enrolments.select("district", "generated", "rejected", "age"))
        .groupBy("district")
        .agg(F.sum("enr_n").alias("total_enrolments"))
    )
    order = [F.col("total_enrolments").desc_nulls_last(), F.col("district").asc_nulls_last()]
    return top_k(totals, order, k)


TOP_DISTRICTS_BY_ENROLMENTS_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT district, CAST(sum(enr_n) AS BIGINT) AS total_enrolments FROM typed GROUP BY district
ORDER BY total_enrolments DESC NULLS LAST, district ASC NULLS LAST LIMIT {TOP_K}"""


def rejected_in_states(
    enrolments: DataFrame, states: Sequence[str] = DEFAULT_REJECTED_STATES
) -> DataFrame:
    """One combined rejected total over the listed states (exact names; NULL never matches)."""
    return enrolments.where(F.col("state").isin(list(states))).agg(
        F.sum(parse_count("rejected")).alias("total_rejected")
    )


REJECTED_IN_STATES_SQL = f"""
SELECT CAST(sum({count_sql('rejected')}) AS BIGINT) AS total_rejected FROM enrolments
WHERE state IN ({', '.join(repr(s) for s in DEFAULT_REJECTED_STATES)})"""


# ---------------------------------------------------------------- shares and drill-downs


def _state_district_shares(enrolments: DataFrame) -> DataFrame:
    """One aggregate per (state, district) holding every numerator the share reports need.

    State-level figures are re-aggregated from this small table, so the
    male-share ranking and both drill-downs share one scan and one shuffle.
    """
    t = typed_measures(
        enrolments.select("state", "district", "gender", "generated", "rejected", "age")
    )
    return t.groupBy("state", "district").agg(
        share_sum(F.col("gender") == "M", F.col("gen_n")).alias("gen_m"),
        share_sum(F.col("gender") == "F", F.col("gen_n")).alias("gen_f"),
        share_sum(F.col("gender") == "F", F.col("rej_n")).alias("rej_f"),
        F.sum("enr_n").alias("enr"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _state_male_share(shares: DataFrame) -> DataFrame:
    # A sum of per-district sums equals the state's sum; an all-NULL state stays NULL.
    return shares.groupBy("state").agg(
        percentage(F.sum("gen_m"), F.sum("enr")).alias("percentage")
    )


def _by_pct(key: str) -> list[Column]:
    return [F.col("percentage").desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_states_by_male_share(enrolments: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k states where cards generated for gender 'M' are the largest share of enrolments.

    The denominator is all the state's enrolments, any gender; a row with a
    NULL rejected still adds to the numerator, so a share can pass 100.
    """
    t = typed_measures(enrolments.select("state", "gender", "generated", "rejected", "age"))
    shares = t.groupBy("state").agg(
        percentage(share_sum(F.col("gender") == "M", F.col("gen_n")), F.sum("enr_n")).alias("percentage")
    )
    return top_k(shares, _by_pct("state"), k)


_MALE_SHARE_CTE = f"""
WITH {TYPED_ENROLMENTS_CTE},
state_share AS (
  SELECT state,
         {pct_sql("sum(CASE WHEN gender = 'M' THEN gen_n ELSE 0 END)", 'sum(enr_n)')} AS percentage
  FROM typed GROUP BY state),
top_states AS (
  SELECT state FROM state_share ORDER BY percentage DESC NULLS LAST, state ASC NULLS LAST
  LIMIT {TOP_K})"""

TOP_STATES_BY_MALE_SHARE_SQL = f"""
{_MALE_SHARE_CTE}
SELECT state, percentage FROM state_share
ORDER BY percentage DESC NULLS LAST, state ASC NULLS LAST LIMIT {TOP_K}"""


def _female_drilldown(enrolments: DataFrame, numerator: str, k: int, n: int) -> DataFrame:
    shares = _state_district_shares(enrolments)
    children = shares.select(
        "state", "district", percentage(F.col(numerator), F.col("enr")).alias("percentage")
    )
    return drilldown(
        _state_male_share(shares), "state", _by_pct("state"), k,
        children, _by_pct("district"), n,
    ).select("state", "district", "percentage", "rownum")


def drilldown_female_generated(
    enrolments: DataFrame, k: int = TOP_K, n: int = TOP_K
) -> DataFrame:
    """In each top male-share state, the n districts with the highest female generated share."""
    return _female_drilldown(enrolments, "gen_f", k, n)


def drilldown_female_rejected(
    enrolments: DataFrame, k: int = TOP_K, n: int = TOP_K
) -> DataFrame:
    """In each top male-share state, the n districts with the highest female rejected share."""
    return _female_drilldown(enrolments, "rej_f", k, n)


def _female_drilldown_sql(measure: str) -> str:
    return f"""
{_MALE_SHARE_CTE},
district_share AS (
  SELECT state, district,
         {pct_sql(f"sum(CASE WHEN gender = 'F' THEN {measure} ELSE 0 END)", 'sum(enr_n)')} AS percentage
  FROM typed WHERE state IN (SELECT state FROM top_states WHERE state IS NOT NULL)
  GROUP BY state, district)
SELECT * FROM (
  SELECT state, district, percentage,
         CAST(row_number() OVER (PARTITION BY state
              ORDER BY percentage DESC NULLS LAST, district ASC NULLS LAST) AS INTEGER) AS rownum
  FROM district_share)
WHERE rownum <= {TOP_K}"""


DRILLDOWN_FEMALE_GENERATED_SQL = _female_drilldown_sql("gen_n")
DRILLDOWN_FEMALE_REJECTED_SQL = _female_drilldown_sql("rej_n")


def acceptance_rate(enrolments: DataFrame) -> DataFrame:
    """One overall percentage: 100 x sum(generated) / sum(enrolments), a ratio of sums."""
    t = typed_measures(enrolments.select("generated", "rejected", "age"))
    return t.agg(percentage(F.sum("gen_n"), F.sum("enr_n")).alias("percentage"))


ACCEPTANCE_RATE_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS percentage FROM typed"""


def acceptance_by_age_bucket(enrolments: DataFrame) -> DataFrame:
    """Acceptance per ten-year age bucket (90 and over in bucket 9; unknown ages in NULL)."""
    t = typed_measures(enrolments.select("generated", "rejected", "age"))
    return (
        t.withColumn("age_bucket", age_bucket(F.col("age_n")))
        .groupBy("age_bucket")
        .agg(percentage(F.sum("gen_n"), F.sum("enr_n")).alias("percentage"))
    )


AGE_BUCKET_SQL = "CASE WHEN age_n >= 0 THEN CAST(least(floor(age_n / 10), 9) AS INTEGER) END"

ACCEPTANCE_BY_AGE_BUCKET_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT {AGE_BUCKET_SQL} AS age_bucket, {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS percentage
FROM typed GROUP BY 1"""


# ---------------------------------------------------------------- runners over a base folder


def exported(report: Callable[[DataFrame], DataFrame], *order: str) -> Callable[..., DataFrame]:
    """A runner that exports the report as one headerless CSV file and returns its rows.

    The export replaces the one before it in `folder`, by default `exports` in the session's
    work folder.
    """

    def run(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
        rows = report(load_enrolments(spark, base_dir))
        export_csv(rows, f"{folder or work_dir(spark) + '/exports'}/{report.__name__}", sort_by=order)
        return rows

    return run


top_rows_per_agency_text_at = exported(top_rows_per_agency_text, "private_agency", "rownum")
rows_per_registrar_at = exported(rows_per_registrar, "registrar")

row_count_at = over_enrolments(row_count)
schema_profile_at = over_enrolments(schema_profile)
top_rows_per_agency_at = over_enrolments(top_rows_per_agency)
state_count_at = over_enrolments(state_count)
districts_per_state_at = over_enrolments(districts_per_state)
sub_districts_per_district_at = over_enrolments(sub_districts_per_district)
agencies_per_state_at = over_enrolments(agencies_per_state)
pincode_count_at = over_enrolments(pincode_count)
generated_per_state_at = over_enrolments(generated_per_state)
top_states_by_generated_at = over_enrolments(top_states_by_generated)
top_districts_by_enrolments_at = over_enrolments(top_districts_by_enrolments)
rejected_in_states_at = over_enrolments(rejected_in_states)
top_states_by_male_share_at = over_enrolments(top_states_by_male_share)
drilldown_female_generated_at = over_enrolments(drilldown_female_generated)
drilldown_female_rejected_at = over_enrolments(drilldown_female_rejected)
acceptance_rate_at = over_enrolments(acceptance_rate)
acceptance_by_age_bucket_at = over_enrolments(acceptance_by_age_bucket)
