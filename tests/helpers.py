"""Shared helpers: DuckDB cross-checks and order-insensitive DataFrame comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` of ``folder`` as view ``name``."""
    con = duckdb.connect()
    for fname in sorted(os.listdir(folder)):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            path = os.path.join(folder, fname)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (dt.datetime, pd.Timestamp)):
        text = str(value)
        return text[:10] if text.endswith("00:00:00") else text
    if isinstance(value, dt.date):
        return str(value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        listed = value.tolist()
        return tuple(_norm(v, digits) for v in listed) if isinstance(listed, list) else _norm(listed, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of(frame, columns, digits: int = 6) -> Counter:
    """Bag of normalised row tuples of a pandas frame or list of Rows."""
    if isinstance(frame, pd.DataFrame):
        records = frame[columns].astype(object).where(frame[columns].notna(), None).itertuples(index=False)
    else:
        records = ([r[c] for c in columns] for r in frame)
    return Counter(tuple(_norm(v, digits) for v in rec) for rec in records)


def assert_same_bag(actual_df, expected: pd.DataFrame, ignore=(), digits: int = 6) -> None:
    """Spark DataFrame equals the DuckDB result as a bag of rows (float-rounded)."""
    columns = [c for c in actual_df.columns if c not in ignore]
    assert sorted(columns) == sorted(c for c in expected.columns if c not in ignore), (
        columns,
        list(expected.columns),
    )
    got = rows_of(actual_df.collect(), columns, digits)
    want = rows_of(expected, columns, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}"
    )
