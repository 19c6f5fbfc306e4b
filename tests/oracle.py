"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import pandas as pd

from pickpath.tables import TABLE_NAMES


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (pd.Timestamp,)) or (hasattr(value, "isoformat") and not isinstance(value, str)):
        text = value.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(frame: pd.DataFrame, columns) -> list:
    out = [tuple(_norm(v) for v in rec)
           for rec in frame[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, folder: str, sql: str) -> int:
    """The Spark result and the SQL result hold the same multiset of rows."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duckdb_frame(folder, sql), columns)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL; "
            f"only in Spark: {only_got}; only in SQL: {only_want}")
    return len(got)
