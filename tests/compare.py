"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ("records", "page_files", "page_events", "ocr_output", "layout_rows", "detections", "search_requests", "recognition_results")
JSON_COLUMNS = {"keyword_json", "value", "document"}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, col: str | None = None):
    if v is None:
        return None
    if col in JSON_COLUMNS and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def spark_rows(df, columns):
    return [tuple(norm(r[c], c) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    out = []
    for r in cur.fetchall():
        out.append(tuple(norm(_struct(r[i]), c) for i, c in zip(idx, columns)))
    return out


def _struct(v):
    if isinstance(v, dict):
        return tuple(_struct(x) for x in v.values())
    if isinstance(v, list):
        return [_struct(x) for x in v]
    return v


def assert_same(got, want, limit: int = 5):
    g, w = Counter(got), Counter(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {list(missing.items())[:limit]}; extra {list(extra.items())[:limit]}"
    )
