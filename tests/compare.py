"""Compare a Spark result with the same query's reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["raw_quotes", "ticks", "feeds", "sink_records", "subscriptions", "series_defs", "endpoint_answers", "disconnects"]


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, datetime):  # Spark gives local times without a zone, DuckDB gives them with one
        return v.astimezone(timezone.utc)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def same_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 0.0) -> str | None:
    """None if both hold the same multiset of rows; else a short description."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if u != v and not (rel and math.isclose(u, v, rel_tol=rel)):
                    return f"value {u!r} != {v!r} in {x} / {y}"
            elif u != v:
                return f"value {u!r} != {v!r} in {x} / {y}"
    return None
