"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if type(v).__name__ == "NaTType":
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if type(v).__name__ == "Timestamp":
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _rows(records, cols):
    return sorted(
        (tuple(_norm(r[c]) for c in cols) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def _same(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return str(a)[:26] == str(b)[:26]
    return a == b


def assert_same(spark_df, con, sql: str) -> int:
    """Rows of the Spark frame equal the SQL result (order-free, floats within tolerance)."""
    expected = con.execute(sql).fetchdf()
    cols = list(expected.columns)
    got = [r.asDict() for r in spark_df.select(*cols).collect()]
    exp = expected.to_dict("records")
    g, e = _rows(got, cols), _rows(exp, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for x, y in zip(g, e):
        for c, a, b in zip(cols, x, y):
            assert _same(a, b), f"column {c}: {a!r} != {b!r}\nspark {x}\nsql   {y}"
    return len(g)
