"""Multiset comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("menu_days", "curves", "curve_feed", "published_scores")


def _norm(value, digits):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, digits)
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        return tuple(_norm(v, digits) for v in list(value))
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def rows(records, columns, digits=9):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def spark_rows(df, digits=9):
    return rows([r.asDict() for r in df.collect()], df.columns, digits)


def duckdb_rows(tables_dir, sql, columns, digits=9):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    records = [dict(zip(names, row)) for row in cursor.fetchall()]
    return rows(records, columns, digits)
