"""Compare a Spark query with its DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["train_roster", "exam_roster", "train_a", "train_b", "exam_a", "exam_b"]


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, str):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, tuple):
            out.append((2, repr(tuple(None if x is None else round(x, 6) if isinstance(x, float) else x for x in v))))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def mismatches(spark_rows: list[tuple], sql_rows: list[tuple], tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row multisets, matched after sorting on rounded values."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)}, sql {len(b)}"]
    out = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            out.append(f"spark {ra} != sql {rb}")
            if len(out) >= limit:
                break
    return out


def compare(df, root: str, sql: str, tol: float = 1e-9) -> list[str]:
    return mismatches([tuple(r) for r in df.collect()], duck(root, sql), tol)
