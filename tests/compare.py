"""Order-insensitive comparison of a Spark DataFrame with the result of DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import datetime

TABLES = ["chartevents", "admissions", "icustays", "patients", "diagnoses_icd", "drgcodes", "labevents",
          "mortality", "epoch_logits", "item_concepts", "value_limits"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        r = round(float(v), digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records, digits: int) -> Counter:
    out = Counter()
    for rec in records:
        out[tuple(_norm(x, digits) for x in rec)] += 1
    return out


def compare(spark_df, sql: str, data_dir: str, digits: int = 6) -> tuple[bool, str]:
    """True when both results hold the same multiset of rows (floats rounded to ``digits``)."""
    columns = list(spark_df.columns)
    left = [tuple(r) for r in spark_df.collect()]
    cursor = duck_connection(data_dir).execute(sql)
    right_columns = [d[0] for d in cursor.description]
    if sorted(columns) != sorted(right_columns):
        return False, f"columns differ: {columns} vs {right_columns}"
    order = [right_columns.index(c) for c in columns]
    right = [tuple(r[i] for i in order) for r in cursor.fetchall()]
    a, b = rows_of(left, digits), rows_of(right, digits)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return False, f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; only spark {only_a}; only sql {only_b}"
