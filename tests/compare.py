"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

from routecast.sources.tables import RAW_TABLES


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the raw tables of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return ts.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (list, tuple, dict)):
        return _norm(value.item())
    if hasattr(value, "tolist"):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "isoformat") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return _sorted([tuple(_norm(r[c]) for c in columns) for r in df.collect()])


def diff(spark_df, base_dir: str, sql: str, columns: list[str] | None = None, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB (empty lists when equal)."""
    cols = columns or list(spark_df.columns)
    duck_cols, duck = duckdb_rows(base_dir, sql)
    pos = [duck_cols.index(c) for c in cols]
    a = spark_rows(spark_df, cols)
    b = _sorted([tuple(_norm(r[i]) for i in pos) for r in duck])
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b, len(a), len(b)
