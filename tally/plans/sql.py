"""SQL fragments for the reference queries that state what each report returns.

The reference queries run on DuckDB over the same tables registered as views
under their own names; tests compare each report with its query. These
helpers spell the shared typing rules once.
"""

from __future__ import annotations


def count_sql(column: str) -> str:
    """A count in SQL: trimmed optional sign and ASCII digits within 64 bits, else NULL."""
    return f"TRY_CAST(regexp_extract({column}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT)"


def tally_day_sql(column: str) -> str:
    """yyyymmdd text to a date when it is eight digits forming a real date, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') "
        f"THEN CAST(try_strptime({column}, '%Y%m%d') AS DATE) END"
    )


def pct_sql(numerator: str, denominator: str) -> str:
    """100 x numerator / denominator as a double, NULL for a 0 or NULL divisor."""
    return (
        f"CAST({numerator} AS DOUBLE) * 100 / NULLIF(CAST({denominator} AS DOUBLE), 0)"
    )


# The enrolment table with its measures typed; reports select from it.
TYPED_ENROLMENTS_CTE = f"""
typed AS (
  SELECT *,
         {count_sql('generated')} AS gen_n,
         {count_sql('rejected')} AS rej_n,
         {count_sql('generated')} + {count_sql('rejected')} AS enr_n,
         {count_sql('age')} AS age_n
  FROM enrolments
)"""
