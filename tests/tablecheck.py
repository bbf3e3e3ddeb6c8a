"""Helpers for comparing jobs with reference SQL: the folder of test tables,
DuckDB views over a folder's tables, and order-blind row comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set", allow_module_level=True)
    return root


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _canon(v):
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # A nullable column of whole numbers holds floats in one frame and integers in the other.
        return int(v) if v.is_integer() else round(v, 6)
    if v is pd.NA:
        return "nan"
    if hasattr(v, "is_nan") and hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(pdf) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        out.append(tuple(_canon(x) for x in r))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_pdf):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns)
    a, b = rows_of(got), rows_of(duck_pdf)
    if a != b:
        sa, sb = set(map(repr, a)), set(map(repr, b))
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only ours: {sorted(sa - sb)[:3]}; "
                             f"only reference: {sorted(sb - sa)[:3]}")
