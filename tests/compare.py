"""Row-multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import json
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view named after its file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), places)
    return v


def spark_rows(df, json_cols=()):
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        for c in json_cols:
            d[c] = json.loads(d[c]) if d[c] is not None else None
        out.append(tuple(norm(d[c]) for c in df.columns))
    return out


def duck_rows(con, sql, json_cols=()):
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(cols, r))
        for c in json_cols:
            d[c] = json.loads(d[c]) if d[c] is not None else None
        out.append(tuple(norm(d[c]) for c in cols))
    return cols, out


def diff(got, want, limit: int = 5) -> str:
    g, w = collections.Counter(got), collections.Counter(want)
    extra, missing = list((g - w).elements()), list((w - g).elements())
    if not extra and not missing:
        return ""
    lines = [f"rows: spark={len(got)} sql={len(want)}"]
    lines += [f"  only spark: {x}" for x in extra[:limit]]
    lines += [f"  only sql:   {x}" for x in missing[:limit]]
    return "\n".join(lines)
