"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import glob
import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    from decimal import Decimal
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches(df, sql: str, data_dir: str, tol: float = 1e-6, ordered_by: list[str] | None = None):
    """Rows of ``df`` equal the SQL's rows as multisets (floats within ``tol``); column names equal."""
    cols, expected = duck_rows(sql, data_dir)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if ordered_by is None:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y, tol) for x, y in zip(a, e)), f"row differs:\n spark {a}\n duck  {e}"
