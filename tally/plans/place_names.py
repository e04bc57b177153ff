"""One spelling per place in the tally table.

Producers write the same state or district in different letter case or with stray blanks, which
splits its figures over several report rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import strip_white_space
from tally.session import run_dir, saved
from tally.sinks.parquet import publish_parquet
from tally.sources.tables import load_enrolments

LEVELS = ("state", "district", "sub_district")
# Most hash values that are broadcast to find the rows with a place to respell, a power of two.
RESPELT_HASHES = 1 << 20


def place_spellings(enrolments: DataFrame) -> DataFrame:
    """Each place as written (LEVELS) with the spelling to use at each level (`use_<level>`).

    The most frequent spelling wins, of equally frequent ones the smallest. Rows are counted once
    per written place; all else works on those counts.
    """
    keys = [f"{level}_key" for level in LEVELS]
    written = (
        enrolments.groupBy(*LEVELS)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumns({f"tidy_{level}": strip_white_space(level) for level in LEVELS})
        .withColumns({f"{level}_key": F.lower(f"tidy_{level}") for level in LEVELS})
    )
    places = written.select(*LEVELS, *keys)
    for depth, level in enumerate(LEVELS, start=1):
        within, tidy = keys[:depth], f"tidy_{level}"
        spelling = (
            written.groupBy(*within, tidy)
            .agg(F.sum("n").alias("n"))
            .groupBy(*[F.col(key).alias(f"use_{key}") for key in within])
            .agg(F.min(F.struct(-F.col("n"), F.col(tidy))).getField(tidy).alias(f"use_{level}"))
        )
        same = [F.col(key).eqNullSafe(F.col(f"use_{key}")) for key in within]
        places = places.join(spelling, reduce(Column.__and__, same)).drop(*[f"use_{key}" for key in within])
    return places.drop(*keys)


def conformed_enrolments(enrolments: DataFrame) -> DataFrame:
    """The tally table with one spelling per state, district and sub-district; no row is lost.

    Outer white space goes from places and gender, and gender is in upper case. Names that differ
    in case alone are one place, judged within its parent. NULL stays NULL and, as a parent, is a
    place of its own. Running it on its own result changes nothing.

    Most rows have the right spelling already. The others are told by a hash of their place, of
    which at most RESPELT_HASHES values are broadcast, so only they are shuffled to be respelt.
    """
    differs = [~F.col(level).eqNullSafe(F.col(f"use_{level}")) for level in LEVELS]
    # Several joins use this small table, so it is worked out once and kept in the checkpoint folder.
    respelt = saved(place_spellings(enrolments).where(reduce(Column.__or__, differs)))
    place_hash = F.xxhash64(*LEVELS).bitwiseAND(F.lit(RESPELT_HASHES - 1)).alias("place_hash")
    hashes = F.broadcast(respelt.select(place_hash).distinct())
    rows = enrolments.select("*", place_hash)
    right = rows.join(hashes, "place_hash", "left_anti").select(*enrolments.columns)

    respelt = respelt.withColumnsRenamed({level: f"written_{level}" for level in LEVELS})
    same = [F.col(level).eqNullSafe(F.col(f"written_{level}")) for level in LEVELS]
    looked_up = rows.join(hashes, "place_hash", "left_semi").join(respelt, reduce(Column.__and__, same), "left")
    # Another place can have the same hash value; it has no match and stays as it is.
    use = {level: F.coalesce(f"use_{level}", level).alias(level) for level in LEVELS}
    conformed = right.union(looked_up.select(*[use.get(c, F.col(c)) for c in enrolments.columns]))
    return conformed.withColumn("gender", F.upper(strip_white_space("gender")))


def conformed_enrolments_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the tally table with conformed place names and return it."""
    path = f"{run_dir(spark, 'conformed_enrolments')}/conformed_enrolments"
    publish_parquet(conformed_enrolments(load_enrolments(spark, base_dir)), path)
    return spark.read.parquet(path)
