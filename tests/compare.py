"""Helpers comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ["checkins", "cities", "posts", "positive_words", "negative_words", "text_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        sample = col.dropna()
        kind = type(sample.iloc[0]).__name__ if len(sample) else ""
        if col.dtype.kind == "M" or kind in ("date", "datetime", "Timestamp"):
            df[c] = pd.to_datetime(col).astype(str)
        elif col.dtype.kind == "f":
            df[c] = col.round(6)
        elif col.dtype == object and kind not in ("str", "bool", ""):
            df[c] = col.map(lambda v: tuple(v) if v is not None and not isinstance(v, (str, bool)) else v)
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(list(df.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    expected = expected[list(got.columns)]
    a, b = normalise(got), normalise(expected)
    assert a.shape == b.shape, (a.shape, b.shape)
    pd.testing.assert_frame_equal(a, b, check_dtype=False, atol=1e-5)
