"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

PROJECT_TABLES = [
    "gdp_data",
    "global_emissions",
    "global_trade",
    "trade_feed",
    "country_aliases",
    "country_requests",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "is_integer") and not isinstance(v, bool) and not isinstance(v, int):
        return _norm(float(v), places)
    return v


def _rel_close(a, b, places):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10 ** -(places + 1), abs_tol=10 ** -places)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_rel_close(x, y, places) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, folder: str, sql: str, places: int = 6) -> int:
    """Multiset equality of rows, doubles compared to ``places`` decimals (relative for big values)."""
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = Counter(tuple(_norm(v, places) for v in r) for r in got)
    e = Counter(tuple(_norm(v, places) for v in r) for r in expected)
    if g == e:
        return len(got)
    # Fall back to a sorted pairwise comparison with a tolerance for rounding at the edges.
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 3)) for x in r)
    gs = sorted(g.elements(), key=lambda r: repr(key(r)))
    es = sorted(e.elements(), key=lambda r: repr(key(r)))
    bad = [(a, b) for a, b in zip(gs, es) if not _rel_close(a, b, places)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
    return len(got)
