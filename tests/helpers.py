"""Comparing Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_frame(sql: str, sf_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _float(v: float):
    if math.isnan(v):
        return None
    return float(v)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return _float(v)
    if isinstance(v, Decimal):
        return _float(float(v))
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns=None) -> list[tuple]:
    cols = list(columns or pdf.columns)
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def _sort_key(row):
    # Floats sort on a coarse rounding so that last-bit differences between
    # engines cannot reorder otherwise equal rows.
    return tuple(
        (x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toPandas())


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = rows_of(spark_df.toPandas())
    want = rows_of(expected, columns=list(expected.columns))
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), (
            f"first difference: {g} != {w}"
        )
