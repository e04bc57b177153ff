"""Places that were left out or misspelt in the tally table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.place_names import LEVELS, conformed_enrolments
from tally.session import run_dir
from tally.sinks.parquet import publish_parquet
from tally.sources.tables import load_enrolments


def missing_places_filled(conformed: DataFrame) -> DataFrame:
    """Tallies with missing places filled in from their postal code, and n_filled, how many were.

    A row that lacks a state, district or sub-district is matched with the complete places of its
    six-digit postal code that agree with what it has, ignoring case. What all of them have in
    common is filled in. Each combination of places is looked up once, not each row, and complete
    rows are passed on without a look-up.
    """
    places = ["pincode", *LEVELS]
    combinations = conformed.select(*places).distinct()
    lacking = reduce(Column.__or__, [F.col(level).isNull() for level in LEVELS])
    complete = combinations.where(~lacking & F.col("pincode").rlike(r"^[0-9]{6}\z"))
    known = complete.select("pincode", *[F.col(level).alias(f"known_{level}") for level in LEVELS])
    agrees = [
        F.col(level).isNull() | (F.lower(level) == F.lower(f"known_{level}")) for level in LEVELS
    ]
    matches = combinations.where(lacking).join(known, "pincode").where(reduce(Column.__and__, agrees))
    common = matches.groupBy(*places).agg(
        *[
            F.when(F.min(f"known_{v}") == F.max(f"known_{v}"), F.min(f"known_{v}")).alias(f"common_{v}")
            for v in LEVELS
        ]
    )
    common = common.withColumnsRenamed({p: f"given_{p}" for p in places})
    same = [F.col(p).eqNullSafe(F.col(f"given_{p}")) for p in places]
    joined = conformed.where(lacking).join(common, reduce(Column.__and__, same), "left")
    filled = {v: F.coalesce(f"common_{v}", v).alias(v) for v in LEVELS}
    gained = [(F.col(v).isNull() & F.col(f"common_{v}").isNotNull()).cast("int") for v in LEVELS]
    looked_up = joined.select(
        *[filled.get(c, F.col(c)) for c in conformed.columns],
        reduce(Column.__add__, gained).alias("n_filled"),
    )
    return conformed.where(~lacking).withColumn("n_filled", F.lit(0)).union(looked_up)


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one character added, left out or replaced, or two neighbours swapped, turns a into b."""
    edits = F.levenshtein(a, b, 2)

    def swapped(i: Column) -> Column:
        return F.concat(a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)), a.substr(i + 2, F.length(a)))

    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & F.exists(places, lambda i: swapped(i) == b))


def near_names(names: DataFrame, within: list[str], name: str) -> DataFrame:
    """Pairs (`within`, a, b) of names under the same parents that are one slip apart, each pair once.

    Names one slip apart share a text that results from leaving out at most one character of
    each. So each name is met by those that share one, not by all others.
    """
    folded = F.lower(name)
    shortened = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(folded), F.lit(1))),
        lambda i: F.concat(folded.substr(F.lit(1), i - 1), folded.substr(i + 1, F.length(folded))),
    )
    keyed = names.select(
        *within, F.col(name).alias("a"), F.explode(F.array_distinct(F.concat(F.array(folded), shortened))).alias("key")
    )
    other = keyed.withColumnRenamed("a", "b")
    pairs = keyed.join(other, [*within, "key"]).where("a < b").select(*within, "a", "b").distinct()
    return pairs.where(one_slip_apart(F.lower("a"), F.lower("b")))


def misspelt_place_names(conformed: DataFrame) -> DataFrame:
    """Pairs of names one typing slip apart under the same parent, the rarer one as `name`.

    States are compared with each other, districts inside their state and sub-districts inside
    their district. Rows that lack the name or a parent don't count.
    """
    places = conformed.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n"))
    found = []
    for depth, level in enumerate(LEVELS):
        within = list(LEVELS[:depth])
        names = places.dropna(subset=[*within, level]).groupBy(*within, level).agg(F.sum("n").alias("n"))
        pairs = near_names(names, within, level)
        for side in ("a", "b"):
            counts = names.select(*within, F.col(level).alias(side), F.col("n").alias(f"n_{side}"))
            pairs = pairs.join(counts, [*within, side])
        # Of equally frequent names the smaller one, a, is taken as the right one.
        rarer = F.col("n_a") < F.col("n_b")
        parents = [(F.col(p) if p in within else F.lit(None).cast("string")).alias(p) for p in LEVELS[:2]]
        found.append(pairs.select(
            F.lit(level).alias("level"),
            *parents,
            F.when(rarer, F.col("a")).otherwise(F.col("b")).alias("name"),
            F.when(rarer, F.col("b")).otherwise(F.col("a")).alias("similar_name"),
            F.least("n_a", "n_b").alias("n_rows"),
            F.greatest("n_a", "n_b").alias("n_similar_rows"),
        ))
    return reduce(DataFrame.unionByName, found)


def missing_places_filled_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the tally table with conformed and filled-in places and return it."""
    path = f"{run_dir(spark, 'missing_places_filled')}/enrolments"
    publish_parquet(missing_places_filled(conformed_enrolments(load_enrolments(spark, base_dir))), path)
    return spark.read.parquet(path)


def misspelt_place_names_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return misspelt_place_names(conformed_enrolments(load_enrolments(spark, base_dir)))
