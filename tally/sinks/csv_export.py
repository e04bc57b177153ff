"""Headerless single-file CSV exports that replace the previous export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tally.sinks.parquet import PublishResult, install, staging_path


def export_csv(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> PublishResult:
    """Writes df as one headerless CSV file in the folder `path`.

    The file is written to a staging folder first; an earlier export at path
    is then moved aside as `<path>_<epoch millis>` and the new one takes its
    place, so path always holds exactly one complete export. Values are
    written exactly: no trimming, doubled quotes inside quoted fields, NULL as
    an empty field and empty text as "". Only the final write is a single
    task; everything upstream stays parallel.
    """
    out = df.repartition(1)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    staged = staging_path(path)
    (
        out.write.option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(staged)
    )
    return PublishResult(path, install(df.sparkSession, staged, path), {})
