"""Runs that publish tables: typed and de-duplicated tally tables, republishing.

Each runner writes under a fresh folder of the session's work folder
(`tally.session.run_dir`) and returns the published table read back, so the
returned DataFrame no longer depends on the computation that produced it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.jobs import quarantine_ingest
from tally.plans.enrolment_quality import deduplicated_enrolments, typed_enrolments
from tally.session import run_dir
from tally.sinks.parquet import publish_parquet
from tally.sources.layouts import ENROLMENT_FEED, SURVEY, Layout
from tally.sources.specs import validate_specs
from tally.sources.tables import load_enrolments, load_table


def typed_enrolments_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the typed tally table (archiving any earlier one) and return it."""
    path = f"{run_dir(spark, 'typed_enrolments')}/typed_enrolments"
    publish_parquet(typed_enrolments(load_enrolments(spark, base_dir)), path)
    return spark.read.parquet(path)


def deduplicated_enrolments_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the tally table without exact repeated rows and return it."""
    path = f"{run_dir(spark, 'deduplicated_enrolments')}/deduplicated_enrolments"
    publish_parquet(deduplicated_enrolments(load_enrolments(spark, base_dir)), path)
    return spark.read.parquet(path)


def archived_republish(feeds: list[tuple[DataFrame, Layout]], output_dir: str) -> DataFrame:
    """Publish each feed twice into the same folders: the rerun archives the first run.

    Returns one row per table folder afterwards: the feed's dataset, which table, whether it is
    the current one or an archive, its path and row count (0 for an empty table).
    """
    spark = feeds[0][0].sparkSession
    folders = []
    for lines, layout in feeds:
        paths = [f"{output_dir}/{layout.dataset}/{table}" for table in ("good", "bad")]
        quarantine_ingest(lines, layout, *paths)
        rerun = quarantine_ingest(lines, layout, *paths)
        for table, result in (("good", rerun.good_table), ("bad", rerun.bad_table)):
            folders.append((layout.dataset, table, "current", result.path))
            folders.append((layout.dataset, table, "archive", result.archived_to))
    counts = [
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(dataset).alias("dataset"), F.lit(table).alias("table"), F.lit(kind).alias("kind"),
            F.lit(path).alias("path"), "n_rows",
        )
        for dataset, table, kind, path in folders
    ]
    return reduce(DataFrame.unionByName, counts)


def archived_republish_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Republish both feeds and list the current and archived tables."""
    feeds = [
        (load_table(spark, base_dir, "enrolment_lines"), ENROLMENT_FEED),
        (load_table(spark, base_dir, "survey_lines"), SURVEY),
    ]
    return archived_republish(feeds, run_dir(spark, "republish"))


def dataset_spec_validation_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_specs(load_table(spark, base_dir, "dataset_specs"))
