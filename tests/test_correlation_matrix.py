"""The wide matrix and its long form for pairs in any order."""

from __future__ import annotations

from barlytics.operators import correlation as C

PAIRS = [("B", "A", 0.5), ("A", "A", 1.0), ("A", "B", 0.5), ("B", "C", None), ("A", "C", -0.25), ("B", "B", 1.0)]


def _pairs(spark):
    return spark.createDataFrame(PAIRS, C.PAIR_SCHEMA).coalesce(1)


def test_matrix_is_built_row_by_row(spark):
    """A pivot would hold a cell for every pair of tickers in each task."""
    matrix = C.correlation_matrix(_pairs(spark))
    assert "pivotfirst" not in matrix._jdf.queryExecution().toString().lower()
    assert sorted(map(tuple, matrix.collect())) == [("A", 1.0, 0.5, -0.25), ("B", 0.5, 1.0, None)]
    assert sorted(map(tuple, C.correlation_matrix(_pairs(spark), ["C", "D"]).collect())) == [("A", -0.25, None), ("B", None, None)]


def test_cells_are_packed_before_they_move(spark):
    """Moving every pair as a row of its own costs more disk than the cells themselves."""
    rows = C.correlation_rows(_pairs(spark))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("MapInArrow")
    assert {r.stock_1: len(r.cells) for r in rows.collect()} == {"A": 3, "B": 3}
    assert sorted(map(tuple, C.correlation_long(rows).collect())) == sorted(p for p in PAIRS if p[2] is not None)
