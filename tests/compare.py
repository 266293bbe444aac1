"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["pipeline", "pipeline_parameter", "pipeline_history", "pipeline_file", "file_store_metadata",
          "workbook_files", "bronze_perf", "incoming_perf", "external_perf", "raw_table_rows"]


def canon(v):
    """A hashable, engine-neutral form of one value."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return canon(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(canon(x) for x in row) for row in pdf.itertuples(index=False, name=None))


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    pdf = con.execute(sql).fetchdf()
    return list(pdf.columns), rows_of(pdf)


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(canon(x) for x in r) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first: {only_a}\nonly in second: {only_b}"
