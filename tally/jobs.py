"""Jobs: the actions that publish tables and exports.

* `quarantine_ingest`: parse delivered files against a declared layout and
  publish the well-formed and malformed records as two Parquet tables in one
  pass, archiving earlier versions and reporting loaded, good and bad counts.
* `strict_load`: publish delivered files as one table, or nothing at all if a record is malformed.
* `strict_report_suite`: the enrolment report job: one strict load feeding the sixteen
  reports in five groups, with two CSV exports.
* `ingest_declared`: load every dataset that has a descriptor, as its descriptor says.

Everything upstream of a job is lazy; a job is where Spark runs.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans import enrolment_reports as reports
from tally.plans.shared_totals import SUITE_GROUPINGS, suite_reports, totals_by
from tally.sinks.csv_export import export_csv
from tally.sinks.parquet import (
    PublishResult,
    discard_pair,
    publish_pair,
    publish_parquet,
    publish_split,
    recover_pair,
    stage_pair,
    stage_table,
)
from tally.sources.files import any_file, read_declared
from tally.sources.layouts import ENROLMENT_FEED, Layout, parse_lines
from tally.sources.records import CORRUPT_COLUMN, DEFAULT_BLOCK_LINES
from tally.sources.specs import DatasetSpec, load_spec, validate_specs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    dataset: str
    loaded: int
    good: int
    bad: int
    good_table: PublishResult
    bad_table: PublishResult


def quarantine_ingest(
    lines: DataFrame,
    layout: Layout,
    good_path: str,
    bad_path: str,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> IngestReport:
    """Publishes well-formed records at good_path and malformed ones at bad_path.

    Both tables have the declared columns plus corrupt_record (NULL on good
    rows, the raw record text on bad rows, whose fields are NULL). The parse
    runs once: rows are written in one pass partitioned by quality and the
    counts are observed during that write, so good + bad = loaded always.
    """
    parsed = parse_lines(lines, layout, block_lines).select(*layout.columns, CORRUPT_COLUMN)
    flagged = parsed.withColumn("_bad", F.col(CORRUPT_COLUMN).isNotNull())
    counts = {
        "loaded": F.count(F.lit(1)),
        "good": F.count_if(~F.col("_bad")),
        "bad": F.count_if(F.col("_bad")),
    }
    bad_table, good_table = publish_split(flagged, "_bad", bad_path, good_path, counts)
    c = good_table.counts
    report = IngestReport(layout.dataset, c["loaded"], c["good"], c["bad"], good_table, bad_table)
    log.info("%s loaded=%d good=%d bad=%d", layout.dataset, report.loaded, report.good, report.bad)
    return report


class MalformedRecord(ValueError):
    """A strict load met a record that doesn't fit its layout."""


def strict_load(lines: DataFrame, layout: Layout, path: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Publishes the records of delivered lines as the table at path, if all are well-formed.

    One malformed record raises MalformedRecord, naming the first by file and line, and leaves
    an earlier table in place.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines, layout, block_lines)
    flagged = parsed.withColumn("_bad", F.col(CORRUPT_COLUMN).isNotNull())
    first_bad = F.min(F.when(F.col("_bad"), F.struct("file_name", "line_no", CORRUPT_COLUMN)))
    recover_pair(spark, None, path)
    columns = [F.col(f"`{c}`") for c in layout.columns]
    pair = stage_table(flagged, columns, path, {"first_bad": first_bad})
    if bad := pair.counts["first_bad"]:
        discard_pair(spark, pair)
        raise MalformedRecord(f"{bad['file_name']}, line {bad['line_no']}: {bad[CORRUPT_COLUMN]}")
    publish_pair(spark, pair, None, path)
    return spark.read.parquet(path).select(*columns)


# The sixteen reports in their five groups, as the report job runs them.
REPORT_GROUPS = (
    ("row_count", "top_rows_per_agency_text"),
    ("schema_profile", "rows_per_registrar", "state_count", "districts_per_state",
     "sub_districts_per_district", "agencies_per_state"),
    ("top_states_by_generated", "top_districts_by_enrolments", "generated_per_state"),
    ("pincode_count", "rejected_in_states"),
    ("top_states_by_male_share", "drilldown_female_generated", "acceptance_rate"),
)

# Reports that are also exported as one headerless CSV file, with the order of its rows.
EXPORTS = {"top_rows_per_agency_text": ("private_agency", "rownum"), "rows_per_registrar": ("registrar",)}


def report_suite(enrolments: DataFrame, output_dir: str) -> DataFrame:
    """Runs the sixteen reports, group after group, and exports two of them as headerless CSV.

    The table is read three times: for the totals that fourteen reports share, for the top rows
    and for the column profile. Each group is published as a table of (report, group_no, row),
    each row as JSON, before the next one starts, so a failure leaves the later groups unrun. All
    groups' rows are returned.
    """
    spark = enrolments.sparkSession
    totals_path = f"{output_dir}/shared_totals"
    publish_parquet(totals_by(enrolments, SUITE_GROUPINGS), totals_path)
    results = suite_reports(spark.read.parquet(totals_path))
    paths = []
    for group_no, names in enumerate(REPORT_GROUPS, start=1):
        outputs = []
        for name in names:
            result = results[name] if name in results else getattr(reports, name)(enrolments)
            if name in EXPORTS:
                result = result.persist()
                export_csv(result, f"{output_dir}/{name}", sort_by=EXPORTS[name])
            row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in result.columns])).alias("row")
            outputs.append(result.select(F.lit(name).alias("report"), F.lit(group_no).alias("group_no"), row))
        paths.append(publish_parquet(reduce(DataFrame.unionByName, outputs), f"{output_dir}/group_{group_no}").path)
    return spark.read.parquet(*paths)


def strict_report_suite(lines: DataFrame, output_dir: str) -> DataFrame:
    """The report job: a strict load of the delivered tally lines, then `report_suite` over it.

    A malformed line raises MalformedRecord before any report is computed or published.
    """
    return report_suite(strict_load(lines, ENROLMENT_FEED, f"{output_dir}/tallies"), output_dir)


def ingest_declared(spark: SparkSession, specs: DataFrame, root: str, output_root: str) -> DataFrame:
    """Loads every declared dataset by its descriptor and publishes its good and bad records.

    The descriptor names the files (under root), how to read them and where the tables go (under
    output_root); without bad_path no bad table is kept. One row per descriptor: dataset, outcome and
    the records loaded, good and bad. outcome is "invalid" (a descriptor that
    `validate_specs` objects to), "no_files", "aborted" (FAILFAST met a malformed record;
    earlier tables stay) or "published". DROPMALFORMED doesn't count what it drops. A few
    datasets load at a time, so that small ones don't leave executors idle.
    """

    def load(dataset: str, valid: bool) -> tuple:
        if not valid:
            return dataset, "invalid", None, None
        spec = load_spec(specs, dataset)
        if not any_file(spark, f"{root.rstrip('/')}/{spec.file_glob}"):
            return dataset, "no_files", None, None
        return dataset, *_ingest_spec(spark, spec, root, output_root)

    with ThreadPoolExecutor(4) as pool:
        rows = list(pool.map(load, *zip(*validate_specs(specs).select("dataset", "valid").collect())))
    schema = "dataset string, outcome string, n_good bigint, n_bad bigint"
    loaded = (F.col("n_good") + F.col("n_bad")).alias("n_loaded")
    return spark.createDataFrame(rows, schema).select("dataset", "outcome", loaded, "n_good", "n_bad")


def _ingest_spec(spark: SparkSession, spec: DatasetSpec, root: str, output_root: str) -> tuple:
    """Outcome, good and bad records of one valid descriptor that has files."""
    good_path = f"{output_root}/{spec.good_path}"
    bad_path = f"{output_root}/{spec.bad_path}" if spec.bad_path is not None else None
    strict = spec.mode.upper() == "FAILFAST"
    # A strict load is read permissively and judged before anything is published.
    records = read_declared(spark, replace(spec, mode="PERMISSIVE") if strict else spec, root)
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    counts = {"good": F.count_if(~F.col("_bad")), "bad": F.count_if(F.col("_bad"))}
    recover_pair(spark, bad_path, good_path)
    pair = stage_pair(records.withColumn("_bad", bad), "_bad", good_path, counts)
    log.info("%s good=%d bad=%d", spec.dataset, pair.counts["good"], pair.counts["bad"])
    if strict and pair.counts["bad"]:
        discard_pair(spark, pair)
        return "aborted", None, None
    publish_pair(spark, pair, bad_path, good_path)
    return "published", pair.counts["good"], pair.counts["bad"]
