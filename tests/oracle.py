"""Running reference SQL on DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb

TABLES = ("enrolments", "enrolment_lines", "survey_lines", "dataset_specs", "feed_manifests")


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
