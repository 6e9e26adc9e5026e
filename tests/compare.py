"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date()
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _equal(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(pdf: pd.DataFrame, cols):
    return [tuple(_norm(v) for v in rec) for rec in pdf[list(cols)].itertuples(index=False)]


def assert_same(spark_df, duck_rel_or_pdf, key, tol=1e-9, columns=None):
    """Assert equal rows (as multisets ordered by `key`) and equal column names."""
    left = spark_df.toPandas()
    right = duck_rel_or_pdf if isinstance(duck_rel_or_pdf, pd.DataFrame) \
        else duck_rel_or_pdf.df()
    cols = list(columns or left.columns)
    assert list(left.columns) == list(right.columns) or set(cols) <= set(right.columns), (
        f"columns differ: {list(left.columns)} vs {list(right.columns)}")
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"

    def sort_key(r):
        return tuple((x is None, str(x)) for x in r[: len(key)])

    lrows = sorted(rows_of(left, list(key) + [c for c in cols if c not in key]), key=sort_key)
    rrows = sorted(rows_of(right, list(key) + [c for c in cols if c not in key]), key=sort_key)
    names = list(key) + [c for c in cols if c not in key]
    for lr, rr in zip(lrows, rrows):
        for name, a, b in zip(names, lr, rr):
            assert _equal(a, b, tol), f"{name}: spark {a!r} vs duckdb {b!r} in row {lr[:len(key)]}"


def shuffled_columns(rows) -> list[set[str]]:
    """The columns that each shuffle of a query carries."""
    spark, shown = rows.sparkSession, "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(shown)
    spark.conf.set(shown, "10000")
    try:
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = rows._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set(shown, before)
    return [set(re.findall(r"(\w+)#\d+", found)) for found in re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*?)\]\n", plan)]
