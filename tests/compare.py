"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("raw_messages", "labeled_texts", "predict_requests", "category_terms", "sentiment_texts")


def duck_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def rows_of(frame: pd.DataFrame, digits: int = 6) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    rows = [tuple(_norm_value(v, digits) for v in r) for r in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 6) -> int:
    got = spark_df.toPandas()
    want = duck_frame(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    got_rows, want_rows = rows_of(got, digits), rows_of(want, digits)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    diff = [(g, w) for g, w in zip(got_rows, want_rows) if g != w]
    assert not diff, diff[:5]
    return len(got_rows)
