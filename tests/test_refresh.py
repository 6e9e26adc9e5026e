"""Refreshing stored feature tables, and the joined player-week table by hand."""

from __future__ import annotations

import os
import tempfile

import pytest

from downfield.operators.windows import near_marked


@pytest.mark.parametrize("split_on", [(), ("day",)])
def test_rows_near_a_marked_one(spark, split_on):
    rows = spark.createDataFrame([("t", i // 2, i, i in (4, 5)) for i in range(12)] + [(None, 0, 0, True), ("u", 0, 1, False)],
                                 "team string, day int, game int, new boolean")
    found = near_marked(rows, "new", ["team"], ["day", "game"], back=1, ahead=3, split_on=split_on)
    assert sorted((r.team or "", r.game) for r in found.collect()) == [("", 0), *(("t", i) for i in range(3, 9))]
