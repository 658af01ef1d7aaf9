"""Helpers that compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLE_NAMES = ("metros", "city_bounds", "posts", "feed_records", "detections", "tile_stats", "map_requests",
               "story_curves", "heat_points", "spread_events", "spread_tiles")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm_value(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm_value(k, digits), norm_value(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm_value(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, Counter(tuple(norm_value(r[c], digits) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, cols, digits: int = 6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out[tuple(norm_value(rec[c], digits) for c in cols)] += 1
    return out


def assert_same(df, con, sql: str, digits: int = 6):
    cols, got = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
    return sum(got.values())
