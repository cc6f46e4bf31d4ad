"""Comparing a Spark result with expected rows, as multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from typing import Any

import duckdb


def _norm(v: Any) -> Any:
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _sort_key(row: Sequence[Any]) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _close(a: Any, b: Any, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    """Collected Spark rows as normalised tuples."""
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]],
                     rel: float = 1e-9) -> None:
    """Equal as multisets; floats compared with relative tolerance ``rel``."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def duck_rows(tables_dir: str, sql: str, tables: Sequence[str]) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB with each table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]
