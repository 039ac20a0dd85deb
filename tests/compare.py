"""Compare a job's rows with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ("storm_details", "storm_reports", "archive_listings", "build_manifests", "build_catalogs",
          "build_results")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def differences(spark_df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Problems found comparing the rows as multisets; empty when equal."""
    names, expected_rows = duckdb_rows(tables_dir, sql)
    problems = []
    if list(spark_df.columns) != names:
        problems.append(f"columns {spark_df.columns} != {names}")
        return problems
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected_rows)
    extra, missing = got - want, want - got
    if extra or missing:
        problems.append(f"{sum(extra.values())} extra rows, e.g. {list(extra)[:limit]}")
        problems.append(f"{sum(missing.values())} missing rows, e.g. {list(missing)[:limit]}")
    return problems
