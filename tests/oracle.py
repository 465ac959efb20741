"""Comparison of Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["match_feed", "result_files", "fixture_pages", "competitions", "club_aliases", "crests"]


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark result and the reference SQL, as messages."""
    cols = spark_df.columns
    got = normalised(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    ref_cols = rel.columns
    missing = [c for c in cols if c not in ref_cols]
    if missing:
        return [f"reference lacks columns {missing}"]
    want = normalised(con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql}) q").fetchall())
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != reference {len(want)}")
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:limit]
    lack = [r for r in want if r not in gs][:limit]
    if extra:
        problems.append(f"unexpected rows {extra}")
    if lack:
        problems.append(f"missing rows {lack}")
    return problems
