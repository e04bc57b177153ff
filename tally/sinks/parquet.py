"""Publishing Parquet tables: archive the previous version, never lose the current one.

A publish writes to a staging folder beside the target first. Only when that
write has succeeded is an existing table moved aside as
`<path>_<epoch millis>` and the staging folder renamed into its place, so a
failed write leaves the previous table where it was. Rows are counted while
they are written (an `Observation`), not by a second pass.

Renames go through the Hadoop FileSystem of the path, so they are cheap on
HDFS and local disks; on object stores a rename is a copy and is not atomic.

Two tables that belong together, such as the good and the bad records of one
load, are published as a pair. Both are written first; one rename then marks
them as complete, and from there on a stopped publish is finished by the next
run instead of undone. So a good table never stays beside an older bad one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PublishResult:
    path: str
    archived_to: str | None
    counts: dict


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Creates a folder (and its parents) if it does not exist yet."""
    fs, hpath = _hadoop(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _hadoop(spark, source)
    _, dst = _hadoop(spark, target)
    # Renaming onto an existing folder would nest the source inside it.
    if fs.exists(dst):
        raise FileExistsError(f"rename target already exists: {target}")
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def _delete_own(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder this module created in the same run."""
    fs, hpath = _hadoop(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def archive_existing(spark: SparkSession, path: str) -> str | None:
    """Moves an existing table at path aside as `<path>_<epoch millis>`; returns the archive path."""
    if not path_exists(spark, path):
        return None
    millis = int(time.time() * 1000)
    while path_exists(spark, f"{path}_{millis}"):
        millis += 1
    archive = f"{path}_{millis}"
    _rename(spark, path, archive)
    return archive


def install(spark: SparkSession, staged: str, path: str) -> str | None:
    """Archives the table at path, then renames the staged folder into its place."""
    archived = archive_existing(spark, path)
    try:
        _rename(spark, staged, path)
    except Exception:
        if archived is not None and not path_exists(spark, path):
            _rename(spark, archived, path)
        raise
    return archived


def staging_path(path: str) -> str:
    return f"{path.rstrip('/')}._staging-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def publish_parquet(
    df: DataFrame,
    path: str,
    counts: dict[str, Column] | None = None,
    partition_by: Sequence[str] = (),
) -> PublishResult:
    """Writes df as the Parquet table at path, archiving any previous table first.

    `counts` are aggregate expressions observed during the write (default:
    the row count as `rows`). `partition_by` lays the table out in folders by
    those columns' values, so readers filtering on them read only matching
    folders; rows are not shuffled for it, so a hot value does not end up in
    one task.
    """
    spark = df.sparkSession
    observed = counts or {"rows": F.count(F.lit(1))}
    obs = Observation(f"publish-{uuid.uuid4().hex[:8]}")
    staged = staging_path(path)
    try:
        writer = df.observe(obs, *[expr.alias(name) for name, expr in observed.items()]).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staged)
    except Exception:
        _delete_own(spark, staged)
        raise
    archived = install(spark, staged, path)
    return PublishResult(path, archived, dict(obs.get))


@dataclass(frozen=True)
class StagedPair:
    """Two tables written beside their targets, not yet visible to readers."""

    folder: str
    counts: dict

    def side(self, flagged: bool) -> str:
        return f"{self.folder}/{SIDE}={str(flagged).lower()}"


# Folder names inside a staged pair, and the suffix of a complete pair that is being switched in.
SIDE, SWITCHING = "_flagged", "._switching"


def stage_pair(
    df: DataFrame, flag: str, unflagged_path: str, counts: dict[str, Column] | None = None
) -> StagedPair:
    """Writes the rows where `flag` is true and false as two tables beside unflagged_path, in one pass.

    A side without rows becomes an empty table. The flag column itself is not stored.
    """
    spark = df.sparkSession
    observed = counts or {"rows": F.count(F.lit(1))}
    obs = Observation(f"split-{uuid.uuid4().hex[:8]}")
    staged = staging_path(unflagged_path)
    data_cols = [F.col(f"`{c}`") for c in df.columns if c != flag]
    try:
        (
            df.observe(obs, *[expr.alias(name) for name, expr in observed.items()])
            .select(*data_cols, F.col(flag).cast("boolean").alias(SIDE))
            .write.partitionBy(SIDE)
            .parquet(staged)
        )
        pair = StagedPair(staged, dict(obs.get))
        for flagged in (True, False):
            if not path_exists(spark, pair.side(flagged)):
                spark.createDataFrame([], df.select(*data_cols).schema).write.parquet(pair.side(flagged))
    except Exception:
        _delete_own(spark, staged)
        raise
    return pair


def stage_table(
    df: DataFrame, columns: Sequence[Column], path: str, counts: dict[str, Column]
) -> StagedPair:
    """Writes `columns` of all rows beside path, as the unflagged side of a pair that has no other.

    `counts` may use any column of df. Two tables in one pass need rows sorted by their side, which
    spills on large loads; one table needs no sort.
    """
    obs = Observation(f"table-{uuid.uuid4().hex[:8]}")
    pair = StagedPair(staging_path(path), {})
    try:
        observed = df.observe(obs, *[expr.alias(name) for name, expr in counts.items()])
        observed.select(*columns).write.parquet(pair.side(False))
    except Exception:
        _delete_own(df.sparkSession, pair.folder)
        raise
    return StagedPair(pair.folder, dict(obs.get))


def discard_pair(spark: SparkSession, pair: StagedPair) -> None:
    """Drops a pair staged in this run; the tables in place stay as they are."""
    _delete_own(spark, pair.folder)


def complete_pair(spark: SparkSession, pair: StagedPair, unflagged_path: str) -> StagedPair:
    """Marks a staged pair as complete, by one rename. From here on its publish is finished, not undone."""
    switching = f"{unflagged_path.rstrip('/')}{SWITCHING}"
    _rename(spark, pair.folder, switching)
    return StagedPair(switching, pair.counts)


def _switch_in(
    spark: SparkSession, pair: StagedPair, flagged_path: str | None, unflagged_path: str
) -> list[PublishResult]:
    """Puts the tables of a complete pair in place that aren't there yet."""
    results = []
    for flagged, path in ((True, flagged_path), (False, unflagged_path)):
        if path is not None and path_exists(spark, pair.side(flagged)):
            results.append(PublishResult(path, install(spark, pair.side(flagged), path), pair.counts))
    return results


def recover_pair(spark: SparkSession, flagged_path: str | None, unflagged_path: str) -> bool:
    """Leaves both tables from the same publish after one that was stopped; True if it finished that one.

    A publish whose tables were both complete is finished. One stopped earlier had changed
    nothing: what it wrote stays beside the tables, where no reader looks. Without a stopped
    publish this does nothing, so it can run any number of times.
    """
    pair = StagedPair(f"{unflagged_path.rstrip('/')}{SWITCHING}", {})
    if not path_exists(spark, pair.folder):
        return False
    _switch_in(spark, pair, flagged_path, unflagged_path)
    _rename(spark, pair.folder, staging_path(unflagged_path))
    return True


def publish_pair(
    spark: SparkSession, pair: StagedPair, flagged_path: str | None, unflagged_path: str
) -> tuple[PublishResult | None, PublishResult]:
    """Archives the tables in place and puts a staged pair there; with no flagged_path, one side of it.

    Call `recover_pair` before staging: while a stopped publish waits to be finished, this fails.
    """
    complete = complete_pair(spark, pair, unflagged_path)
    results = _switch_in(spark, complete, flagged_path, unflagged_path)
    _delete_own(spark, complete.folder)
    return (results[0] if flagged_path is not None else None), results[-1]


def publish_split(
    df: DataFrame,
    flag: str,
    flagged_path: str,
    unflagged_path: str,
    counts: dict[str, Column] | None = None,
) -> tuple[PublishResult, PublishResult]:
    """Publishes the rows where `flag` is true and false as two tables that belong together.

    The rows are written once. If an earlier publish to these paths was stopped, it is
    finished or undone first; if this one is, the next run does the same.
    """
    recover_pair(df.sparkSession, flagged_path, unflagged_path)
    pair = stage_pair(df, flag, unflagged_path, counts)
    return publish_pair(df.sparkSession, pair, flagged_path, unflagged_path)
