"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("ledger_lines", "operator_registry", "api_requests", "listing_pages", "landed_files", "ledger_archives")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _coarse(v):
    """A sort key in which doubles that differ only in their last digits sort together."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" and isinstance(v[1], float):
        return ("f", float(f"{v[1]:.4g}")) if math.isfinite(v[1]) else ("f", str(v[1]))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[0] == "f" == b[0] and isinstance(a[1], float) and isinstance(b[1], float):
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    if len(a) != len(b):
        return False
    sa = sorted(a, key=lambda r: repr(_coarse(r)))
    sb = sorted(b, key=lambda r: repr(_coarse(r)))
    return all(_close(x, y) for x, y in zip(sa, sb))


def diff(a: list[tuple], b: list[tuple], n: int = 5) -> str:
    sa, sb = sorted(map(repr, a)), sorted(map(repr, b))
    only_a = [x for x in sa if x not in set(sb)][:n]
    only_b = [x for x in sb if x not in set(sa)][:n]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
