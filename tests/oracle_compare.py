"""Compare a job's result with its SQL statement run on DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from dockstat.plans.oracles import sql_for

TABLES = [
    "raw_station_status", "raw_station_info", "feed_snapshots", "feed_messages",
    "pipeline_events", "metric_samples", "zones",
]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(i, tuple) and len(i) == 2 for i in v):
            return tuple(sorted((str(k), _norm(x, digits)) for k, x in v))
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def compare(spark_df, con, name, columns=None, digits=6, ordered=False):
    """Return a list of differences (empty when equal) between a job and its SQL."""
    cols = columns or spark_df.columns
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows(spark_df, cols)]
    b = [tuple(_norm(v, digits) for v in r) for r in duck_rows(con, sql_for(name), cols)]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)]
    if only_a or only_b:
        problems.append(f"{len(only_a)} rows differ; spark e.g. {only_a[:2]}; sql e.g. {only_b[:2]}")
    if ordered and not problems and a != b:
        problems.append("order differs")
    return problems
