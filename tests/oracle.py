"""Helpers that compare a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "roster_lines", "feature_catalog", "search_runs", "candidate_scores", "search_log_lines", "subset_requests",
]


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(df, sql: str, base_dir: str, digits: int = 6) -> list[str]:
    """Differences between a DataFrame and the SQL's rows, as messages (empty when equal)."""
    cols, sql_rows = duckdb_rows(sql, base_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
        return problems
    spark_rows = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    sql_norm = [tuple(_norm(v, digits) for v in r) for r in sql_rows]
    a, b = Counter(spark_rows), Counter(sql_norm)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark {len(spark_rows)} vs sql {len(sql_norm)}; only in spark {only_spark}; only in sql {only_sql}"
        )
    return problems
