"""Order-independent comparison of a Spark result with an expected frame."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (pd.Timestamp, datetime.datetime)):
        return _norm(v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.12g}")
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return sdf.toPandas()


LARGE = 200_000


def _same_in_duckdb(actual: pd.DataFrame, expected: pd.DataFrame) -> tuple[int, int]:
    """Rows only in one side, counted with EXCEPT ALL in DuckDB (for large results)."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("a", actual)
    con.register("e", expected)
    only_a = con.execute("SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM e)").fetchone()[0]
    only_e = con.execute("SELECT count(*) FROM (SELECT * FROM e EXCEPT ALL SELECT * FROM a)").fetchone()[0]
    return only_a, only_e


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, limit: int = 5):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    if len(actual) > LARGE or len(expected) > LARGE:
        assert len(actual) == len(expected), (len(actual), len(expected))
        only_a, only_e = _same_in_duckdb(actual, expected)
        assert only_a == only_e == 0, f"rows differ: {only_a} only in actual, {only_e} only in expected"
        return
    a = rows_of(actual)
    e = rows_of(expected)
    if a != e:
        sa, se = set(a), set(e)
        only_a = [r for r in a if r not in se][:limit]
        only_e = [r for r in e if r not in sa][:limit]
        raise AssertionError(f"rows differ: {len(a)} vs {len(e)}; only actual {only_a}; only expected {only_e}")
