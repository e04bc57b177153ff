"""Scorecards and breakdowns of the tally table, keyed so that namesakes stay apart.

These extend the report suite: one summary row per state, district, agency or
registrar, acceptance split by state, gender and age bucket, monthly and
daily totals, and per-state rankings. Each is one scan with map-side partial
aggregation; multi-distinct scorecards are planned by Catalyst with a single
Expand, so no key is ever gathered into one task. Reference SQL sits beside
each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import age_bucket, parse_count, parse_tally_day, percentage, share_sum
from tally.operators import top_k, top_n_per_group
from tally.plans.enrolment_reports import AGE_BUCKET_SQL, over_enrolments, typed_measures
from tally.plans.sql import TYPED_ENROLMENTS_CTE, pct_sql, tally_day_sql

# Postal codes kept per state.
PINCODES_PER_STATE = 10
# Agencies kept per state.
AGENCIES_PER_STATE = 5
# Districts kept by the state-and-name district ranking.
TOP_DISTRICTS = 3


def _totals() -> list:
    return [
        F.sum("gen_n").alias("total_generated"),
        F.sum("rej_n").alias("total_rejected"),
    ]


def _acceptance(alias: str = "acceptance_pct"):
    return percentage(F.sum("gen_n"), F.sum("enr_n")).alias(alias)


# ---------------------------------------------------------------- scorecards


def state_scorecard(enrolments: DataFrame) -> DataFrame:
    """Per state: rows, distinct districts, (district, sub-district) pairs, agencies and
    postal codes, totals, acceptance and the male and female generated shares."""
    t = typed_measures(enrolments)
    return t.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("district").alias("n_districts"),
        F.count_distinct("district", "sub_district").alias("n_sub_districts"),
        F.count_distinct("private_agency").alias("n_agencies"),
        F.count_distinct("pincode").alias("n_pincodes"),
        *_totals(),
        _acceptance(),
        percentage(share_sum(F.col("gender") == "M", F.col("gen_n")), F.sum("enr_n")).alias("male_pct"),
        percentage(share_sum(F.col("gender") == "F", F.col("gen_n")), F.sum("enr_n")).alias("female_pct"),
    )


STATE_SCORECARD_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT state,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT district) AS BIGINT) AS n_districts,
       CAST(count(DISTINCT (district, sub_district))
            FILTER (WHERE district IS NOT NULL AND sub_district IS NOT NULL) AS BIGINT) AS n_sub_districts,
       CAST(count(DISTINCT private_agency) AS BIGINT) AS n_agencies,
       CAST(count(DISTINCT pincode) AS BIGINT) AS n_pincodes,
       CAST(sum(gen_n) AS BIGINT) AS total_generated,
       CAST(sum(rej_n) AS BIGINT) AS total_rejected,
       {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS acceptance_pct,
       {pct_sql("sum(CASE WHEN gender = 'M' THEN gen_n ELSE 0 END)", 'sum(enr_n)')} AS male_pct,
       {pct_sql("sum(CASE WHEN gender = 'F' THEN gen_n ELSE 0 END)", 'sum(enr_n)')} AS female_pct
FROM typed GROUP BY state"""


def district_scorecard(enrolments: DataFrame) -> DataFrame:
    """Per (state, district): rows, sub-districts, totals, enrolments and acceptance."""
    t = typed_measures(enrolments)
    return t.groupBy("state", "district").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sub_district").alias("n_sub_districts"),
        *_totals(),
        F.sum("enr_n").alias("total_enrolments"),
        _acceptance(),
    )


DISTRICT_SCORECARD_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT state, district,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT sub_district) AS BIGINT) AS n_sub_districts,
       CAST(sum(gen_n) AS BIGINT) AS total_generated,
       CAST(sum(rej_n) AS BIGINT) AS total_rejected,
       CAST(sum(enr_n) AS BIGINT) AS total_enrolments,
       {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS acceptance_pct
FROM typed GROUP BY state, district"""


def agency_scorecard(enrolments: DataFrame) -> DataFrame:
    """Per agency: rows, states and registrars reached, totals and acceptance."""
    t = typed_measures(enrolments)
    return t.groupBy("private_agency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("state").alias("n_states"),
        F.count_distinct("registrar").alias("n_registrars"),
        *_totals(),
        _acceptance(),
    )


AGENCY_SCORECARD_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT private_agency,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT state) AS BIGINT) AS n_states,
       CAST(count(DISTINCT registrar) AS BIGINT) AS n_registrars,
       CAST(sum(gen_n) AS BIGINT) AS total_generated,
       CAST(sum(rej_n) AS BIGINT) AS total_rejected,
       {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS acceptance_pct
FROM typed GROUP BY private_agency"""


def registrar_scorecard(enrolments: DataFrame) -> DataFrame:
    """Per registrar: rows, agencies and states, totals and acceptance."""
    t = typed_measures(enrolments)
    return t.groupBy("registrar").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("private_agency").alias("n_agencies"),
        F.count_distinct("state").alias("n_states"),
        *_totals(),
        _acceptance(),
    )


REGISTRAR_SCORECARD_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT registrar,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT private_agency) AS BIGINT) AS n_agencies,
       CAST(count(DISTINCT state) AS BIGINT) AS n_states,
       CAST(sum(gen_n) AS BIGINT) AS total_generated,
       CAST(sum(rej_n) AS BIGINT) AS total_rejected,
       {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS acceptance_pct
FROM typed GROUP BY registrar"""


# ---------------------------------------------------------------- acceptance splits


def acceptance_by_state_gender(enrolments: DataFrame) -> DataFrame:
    """Per (state, gender) exact text: generated, enrolments and acceptance."""
    t = typed_measures(enrolments.select("state", "gender", "generated", "rejected", "age"))
    return t.groupBy("state", "gender").agg(
        F.sum("gen_n").alias("total_generated"),
        F.sum("enr_n").alias("total_enrolments"),
        _acceptance("percentage"),
    )


ACCEPTANCE_BY_STATE_GENDER_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT state, gender, CAST(sum(gen_n) AS BIGINT) AS total_generated,
       CAST(sum(enr_n) AS BIGINT) AS total_enrolments,
       {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS percentage
FROM typed GROUP BY state, gender"""


def _bucketed(enrolments: DataFrame, *keys: str) -> DataFrame:
    t = typed_measures(enrolments.select(*keys, "generated", "rejected", "age"))
    return t.withColumn("age_bucket", age_bucket(F.col("age_n")))


def acceptance_by_age_bucket_gender(enrolments: DataFrame) -> DataFrame:
    """Acceptance per (age bucket, gender)."""
    return (
        _bucketed(enrolments, "gender")
        .groupBy("age_bucket", "gender")
        .agg(_acceptance("percentage"))
    )


ACCEPTANCE_BY_AGE_BUCKET_GENDER_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT {AGE_BUCKET_SQL} AS age_bucket, gender, {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS percentage
FROM typed GROUP BY 1, 2"""


def acceptance_by_age_bucket_per_state(enrolments: DataFrame) -> DataFrame:
    """Acceptance per (state, age bucket)."""
    return (
        _bucketed(enrolments, "state")
        .groupBy("state", "age_bucket")
        .agg(_acceptance("percentage"))
    )


ACCEPTANCE_BY_AGE_BUCKET_PER_STATE_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT state, {AGE_BUCKET_SQL} AS age_bucket, {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS percentage
FROM typed GROUP BY 1, 2"""


def low_acceptance_districts(enrolments: DataFrame) -> DataFrame:
    """Districts whose acceptance is below their own state's (NULL state or district ignored).

    District sums are aggregated once; the state figure is a windowed sum over
    that aggregate (bounded by districts per state), so the scan is shuffled once.
    """
    t = typed_measures(
        enrolments.select("state", "district", "generated", "rejected", "age")
    ).where(F.col("state").isNotNull() & F.col("district").isNotNull())
    per_district = t.groupBy("state", "district").agg(
        F.sum("gen_n").alias("gen"), F.sum("enr_n").alias("enr")
    )
    in_state = Window.partitionBy("state")
    return (
        per_district.select(
            "state",
            "district",
            percentage(F.col("gen"), F.col("enr")).alias("district_pct"),
            percentage(F.sum("gen").over(in_state), F.sum("enr").over(in_state)).alias("state_pct"),
        )
        .where(F.col("district_pct") < F.col("state_pct"))
    )


LOW_ACCEPTANCE_DISTRICTS_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE},
kept AS (SELECT * FROM typed WHERE state IS NOT NULL AND district IS NOT NULL),
s AS (SELECT state, {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS state_pct FROM kept GROUP BY state),
d AS (SELECT state, district, {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS district_pct
      FROM kept GROUP BY state, district)
SELECT d.state, d.district, d.district_pct, s.state_pct
FROM d JOIN s USING (state) WHERE d.district_pct < s.state_pct"""


# ---------------------------------------------------------------- time breakdowns


def monthly_state_totals(enrolments: DataFrame) -> DataFrame:
    """Per (state, month of a valid tally date): rows and totals; invalid dates form month NULL."""
    t = typed_measures(enrolments.select("state", "date", "generated", "rejected", "age"))
    return (
        t.withColumn("month", F.trunc(parse_tally_day("date"), "month"))
        .groupBy("state", "month")
        .agg(F.count(F.lit(1)).alias("n_rows"), *_totals())
    )


MONTHLY_STATE_TOTALS_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT state, CAST(date_trunc('month', {tally_day_sql('date')}) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(gen_n) AS BIGINT) AS total_generated, CAST(sum(rej_n) AS BIGINT) AS total_rejected
FROM typed GROUP BY 1, 2"""


def daily_totals(enrolments: DataFrame) -> DataFrame:
    """Per tally day: rows, totals and acceptance; invalid dates form day NULL."""
    t = typed_measures(enrolments.select("date", "generated", "rejected", "age"))
    return (
        t.withColumn("tally_day", parse_tally_day("date"))
        .groupBy("tally_day")
        .agg(F.count(F.lit(1)).alias("n_rows"), *_totals(), _acceptance())
    )


DAILY_TOTALS_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT {tally_day_sql('date')} AS tally_day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(gen_n) AS BIGINT) AS total_generated, CAST(sum(rej_n) AS BIGINT) AS total_rejected,
       {pct_sql('sum(gen_n)', 'sum(enr_n)')} AS acceptance_pct
FROM typed GROUP BY 1"""


# ---------------------------------------------------------------- per-state rankings


def top_pincodes_per_state(enrolments: DataFrame, n: int = PINCODES_PER_STATE) -> DataFrame:
    """In each state, the n postal codes with the most enrolments."""
    t = typed_measures(enrolments.select("state", "pincode", "generated", "rejected", "age"))
    totals = t.groupBy("state", "pincode").agg(F.sum("enr_n").alias("total_enrolments"))
    order = [F.col("total_enrolments").desc_nulls_last(), F.col("pincode").asc_nulls_last()]
    return top_n_per_group(totals, ["state"], order, n)


TOP_PINCODES_PER_STATE_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE},
g AS (SELECT state, pincode, CAST(sum(enr_n) AS BIGINT) AS total_enrolments
      FROM typed GROUP BY state, pincode)
SELECT * FROM (
  SELECT state, pincode, total_enrolments,
         CAST(row_number() OVER (PARTITION BY state ORDER BY total_enrolments DESC NULLS LAST,
              pincode ASC NULLS LAST) AS INTEGER) AS rownum FROM g)
WHERE rownum <= {PINCODES_PER_STATE}"""


def top_agencies_per_state(enrolments: DataFrame, n: int = AGENCIES_PER_STATE) -> DataFrame:
    """In each state, the n agencies that generated the most cards."""
    t = typed_measures(enrolments.select("state", "private_agency", "generated", "rejected", "age"))
    totals = t.groupBy("state", "private_agency").agg(F.sum("gen_n").alias("total_generated"))
    order = [F.col("total_generated").desc_nulls_last(), F.col("private_agency").asc_nulls_last()]
    return top_n_per_group(totals, ["state"], order, n)


TOP_AGENCIES_PER_STATE_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE},
g AS (SELECT state, private_agency, CAST(sum(gen_n) AS BIGINT) AS total_generated
      FROM typed GROUP BY state, private_agency)
SELECT * FROM (
  SELECT state, private_agency, total_generated,
         CAST(row_number() OVER (PARTITION BY state ORDER BY total_generated DESC NULLS LAST,
              private_agency ASC NULLS LAST) AS INTEGER) AS rownum FROM g)
WHERE rownum <= {AGENCIES_PER_STATE}"""


def top_districts_by_enrolments_in_state(enrolments: DataFrame, k: int = TOP_DISTRICTS) -> DataFrame:
    """The k (state, district) pairs with the most enrolments; namesakes stay apart."""
    t = typed_measures(enrolments.select("state", "district", "generated", "rejected", "age"))
    totals = t.groupBy("state", "district").agg(F.sum("enr_n").alias("total_enrolments"))
    order = [
        F.col("total_enrolments").desc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("district").asc_nulls_last(),
    ]
    return top_k(totals, order, k)


TOP_DISTRICTS_BY_ENROLMENTS_IN_STATE_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE}
SELECT state, district, CAST(sum(enr_n) AS BIGINT) AS total_enrolments FROM typed
GROUP BY state, district
ORDER BY total_enrolments DESC NULLS LAST, state ASC NULLS LAST, district ASC NULLS LAST
LIMIT {TOP_DISTRICTS}"""


def sub_districts_per_state_district(enrolments: DataFrame) -> DataFrame:
    """Distinct non-NULL sub-districts per (state, district)."""
    return enrolments.groupBy("state", "district").agg(
        F.count_distinct("sub_district").alias("n_sub_districts")
    )


SUB_DISTRICTS_PER_STATE_DISTRICT_SQL = """
SELECT state, district, CAST(count(DISTINCT sub_district) AS BIGINT) AS n_sub_districts
FROM enrolments GROUP BY state, district"""


def geography_dimension(enrolments: DataFrame) -> DataFrame:
    """Distinct (state, district, sub-district) triples with row and postal-code counts."""
    return enrolments.groupBy("state", "district", "sub_district").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("pincode").alias("n_pincodes"),
    )


GEOGRAPHY_DIMENSION_SQL = """
SELECT state, district, sub_district, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT pincode) AS BIGINT) AS n_pincodes
FROM enrolments GROUP BY state, district, sub_district"""


state_scorecard_at = over_enrolments(state_scorecard)
district_scorecard_at = over_enrolments(district_scorecard)
agency_scorecard_at = over_enrolments(agency_scorecard)
registrar_scorecard_at = over_enrolments(registrar_scorecard)
acceptance_by_state_gender_at = over_enrolments(acceptance_by_state_gender)
acceptance_by_age_bucket_gender_at = over_enrolments(acceptance_by_age_bucket_gender)
acceptance_by_age_bucket_per_state_at = over_enrolments(acceptance_by_age_bucket_per_state)
low_acceptance_districts_at = over_enrolments(low_acceptance_districts)
monthly_state_totals_at = over_enrolments(monthly_state_totals)
daily_totals_at = over_enrolments(daily_totals)
top_pincodes_per_state_at = over_enrolments(top_pincodes_per_state)
top_agencies_per_state_at = over_enrolments(top_agencies_per_state)
top_districts_by_enrolments_in_state_at = over_enrolments(top_districts_by_enrolments_in_state)
sub_districts_per_state_district_at = over_enrolments(sub_districts_per_state_district)
geography_dimension_at = over_enrolments(geography_dimension)


def agency_rejection_ratio(enrolments: DataFrame) -> DataFrame:
    """Each agency's rejections against those to expect from the people it serves.

    The expected number applies the overall rejection rate of each state, gender and age bucket
    to the agency's own enrolments there. Rows without two counts of 0 or more are left out.
    """
    stratum = ["state", "gender", "bucket"]
    typed = enrolments.select(
        "private_agency", "state", "gender", age_bucket(parse_count("age")).alias("bucket"),
        parse_count("generated").alias("gen_n"), parse_count("rejected").alias("rej_n"),
    )
    # Rows are left out while adding up. A filter before it would parse the counts once more, and
    # the generated code would be too long for the JVM to compile.
    counted = (F.col("gen_n") >= 0) & (F.col("rej_n") >= 0)
    parts = (
        typed.groupBy("private_agency", *stratum)
        .agg(
            F.sum(F.when(counted, F.col("gen_n") + F.col("rej_n"))).alias("enr"),
            F.sum(F.when(counted, F.col("rej_n"))).alias("rej"),
        )
        .where("enr IS NOT NULL")
    )
    everyone = Window.partitionBy(*stratum)
    rate = F.try_divide(F.sum("rej").over(everyone).cast("double"), F.sum("enr").over(everyone).cast("double"))
    return (
        parts.withColumn("expected", F.coalesce(F.col("enr") * rate, F.lit(0.0)))
        .groupBy("private_agency")
        .agg(
            F.sum("enr").alias("total_enrolments"),
            F.sum("rej").alias("total_rejected"),
            F.sum("expected").alias("expected_rejected"),
        )
        .withColumn("rejection_ratio", F.try_divide(F.col("total_rejected").cast("double"), F.col("expected_rejected")))
    )


AGENCY_REJECTION_RATIO_SQL = f"""
WITH {TYPED_ENROLMENTS_CTE},
strata AS (
  SELECT private_agency, enr_n, rej_n,
         sum(rej_n) OVER s / NULLIF(CAST(sum(enr_n) OVER s AS DOUBLE), 0) AS rate
  FROM typed WHERE gen_n >= 0 AND rej_n >= 0
  WINDOW s AS (PARTITION BY state, gender, {AGE_BUCKET_SQL})),
agencies AS (
  SELECT private_agency, CAST(sum(enr_n) AS BIGINT) AS total_enrolments, CAST(sum(rej_n) AS BIGINT) AS total_rejected,
         sum(coalesce(enr_n * rate, 0)) AS expected_rejected
  FROM strata GROUP BY private_agency)
SELECT *, total_rejected / NULLIF(expected_rejected, 0) AS rejection_ratio FROM agencies"""

agency_rejection_ratio_at = over_enrolments(agency_rejection_ratio)
