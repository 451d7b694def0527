"""Writes that must not change text, and single bad inputs that must not stop a job."""

from __future__ import annotations

from barlytics.operators import correlation as C
from barlytics.operators import quality as Q
from barlytics.plans import queries
from tests.conftest import bars_frame, day


def test_checked_bars_hold_every_row_once(spark, data_root, scratch):
    bars = queries.T.price_bars(spark, f"{data_root}/sf0.001")
    Q.write_checked_bars(bars, f"{scratch}/checked")
    both = spark.read.parquet(f"{scratch}/checked")
    assert both.count() == bars.count()
    bad = Q.read_quarantine(spark, f"{scratch}/checked")
    assert bad.exceptAll(Q.quarantine_bad_bars(bars)).isEmpty() and Q.quarantine_bad_bars(bars).exceptAll(bad).isEmpty()


def test_matrix_columns_for_tickers_that_differ_in_case(spark, scratch):
    pairs = spark.createDataFrame([("ABC", "abc", 0.5), ("abc", "ABC", 0.5), ("abc", "abc", 1.0)], "stock_1 string, stock_2 string, correlation double")
    matrix = C.correlation_matrix(pairs)
    assert matrix.columns == ["stock_1", "ABC", "abc~2"]
    matrix.write.parquet(f"{scratch}/matrix")
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/matrix").collect()} == {("ABC", None, 0.5), ("abc", 0.5, 1.0)}
    assert sorted(C.correlation_long(C.correlation_rows(pairs)).collect()) == sorted(pairs.collect())


def test_correlation_of_a_series_that_barely_moves(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    series = {"STILL": [7.1, 7.1, 7.1], "TINY": [1e9, 1e9, 1e9 + 1e-3], "A": [1.0, 1.0, 2.0]}
    bars = bars_frame(spark, [(t, day(d), 1.0, c) for t, cs in series.items() for d, c in zip(days, cs)])
    got = {(r.stock_1, r.stock_2): round(r.correlation, 6) for r in C.price_correlation(Q.usable_bars(bars)).collect()}
    assert got == {(a, b): 1.0 for a in ("A", "TINY") for b in ("A", "TINY")}
