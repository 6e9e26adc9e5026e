"""Season unions with drifting columns, column guards and chronological order."""

from __future__ import annotations

from pyspark.sql import types as T

from downfield.operators.reshape import ensure_columns, sort_chronological, union_seasons


def test_union_seasons_aligns_and_widens(spark):
    a = spark.createDataFrame([(2015, 1)], "season int, n_offense int")
    b = spark.createDataFrame([(2016, 11.0, "x")], "season int, n_offense double, extra string")
    schema = T.StructType([T.StructField("season", T.IntegerType()),
                           T.StructField("n_offense", T.DoubleType())])
    out = union_seasons([a, b], schema)
    rows = sorted(out.collect(), key=lambda r: r.season)
    assert dict(out.dtypes)["n_offense"] == "double"
    assert rows[0].extra is None and rows[1].extra == "x"
    assert [r.n_offense for r in rows] == [1.0, 11.0]


def test_ensure_columns_adds_and_fills(spark):
    df = spark.createDataFrame([(None,), (2.0,)], "a double")
    out = ensure_columns(df, ["a", "b"]).collect()
    assert [(r.a, r.b) for r in out] == [(0.0, 0.0), (2.0, 0.0)]


def test_sort_chronological_puts_missing_last(spark):
    df = spark.createDataFrame([("t", None), ("t", 2), ("t", 1)], "team string, week int")
    assert [r.week for r in sort_chronological(df, ["team", "week"]).collect()] == [1, 2, None]
