"""Loading the Parquet tables a deployment keeps under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENROLMENT_COLUMNS = (
    "date",
    "registrar",
    "private_agency",
    "state",
    "district",
    "sub_district",
    "pincode",
    "gender",
    "age",
    "generated",
    "rejected",
    "mobile_number",
    "email_id",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`; scans stay lazy so pruning and pushdown apply."""
    return spark.read.parquet(table_path(base_dir, name))


def load_enrolments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrolment tally table: thirteen nullable text columns, one row per tally record."""
    return load_table(spark, base_dir, "enrolments")
