"""Helpers for comparing Spark results with result SQL run in DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.map(lambda x: None if pd.isna(x) else str(pd.Timestamp(x)))
        elif pd.api.types.is_float_dtype(s):
            s = (s.round(digits) + 0.0).astype(object).where(s.notna(), None)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            s = s.astype(object).where(s.notna(), None)
        else:
            s = s.map(_scalar(digits))
        out[c] = s
    return out


def _scalar(digits):
    def conv(v):
        if v is None:
            return None
        if isinstance(v, float):
            return None if np.isnan(v) else round(v, digits) + 0.0
        if isinstance(v, (list, tuple, np.ndarray)):
            return tuple(conv(x) for x in v)
        if isinstance(v, (pd.Timestamp,)):
            return str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
        if hasattr(v, "isoformat") and not isinstance(v, str):
            return str(pd.Timestamp(v))
        if isinstance(v, (np.integer,)):
            return int(v)
        if isinstance(v, (np.bool_,)):
            return bool(v)
        return v

    return conv


def rows_of(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    norm = _normalise(df, digits)
    rows = [tuple(r) for r in norm.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, root: str, digits: int = 6) -> int:
    """Assert a Spark DataFrame equals the SQL result (as multisets of rows)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    want = want[list(got.columns)] if set(got.columns) <= set(want.columns) else want
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, digits), rows_of(want, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_sql = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} sql rows; only in spark: {only_spark}; only in sql: {only_sql}"
        )
    return len(a)
