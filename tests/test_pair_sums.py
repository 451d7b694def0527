"""Correlations kept up to date by day equal those computed over the whole history."""

from __future__ import annotations

import random

import pytest

from barlytics.operators import correlation as C
from barlytics.sources import tables as T
from tests.compare import mismatch
from tests.conftest import bars_frame, day


def test_tickers_that_never_traded_together(spark):
    """A ticker that delists before another lists has no correlation with it."""
    early, late = ["2024-01-01", "2024-01-02", "2024-01-03"], ["2024-02-01", "2024-02-02", "2024-02-05"]
    prices = [5.0, 6.0, 4.0]
    rows = [("GONE", day(d), 1.0, p) for d, p in zip(early, prices)] + [("FRESH", day(d), 1.0, p) for d, p in zip(late, prices)]
    pairs = {(r.stock_1, r.stock_2) for r in C.return_correlation(bars_frame(spark, rows)).collect()}
    assert pairs == {("GONE", "GONE"), ("FRESH", "FRESH")}


def test_blocks_hold_few_tickers_when_there_are_few_dates():
    """A tile holds a value for each pair of its tickers, so short histories don't make blocks larger."""
    assert C._block_tickers(5, 1_000_000) ** 2 <= 1_000_000


def test_tiles_computed_in_parts(spark, monkeypatch):
    rows = [(f"T{t:02d}", day(f"2024-01-{d:02d}"), 1.0, 10.0 + (t * d * d) % 17) for t in range(20) for d in range(1, 12) if (t + d) % 7]
    usable = bars_frame(spark, rows)
    whole = C.return_correlation(usable).toPandas()
    peers = C.return_correlation(usable, best=3).toPandas()
    monkeypatch.setattr(C, "PART_TICKERS", 3)
    monkeypatch.setattr(C, "PART_PAIRS", 50)
    assert mismatch(C.return_correlation(usable).toPandas(), whole) is None
    assert mismatch(C.return_correlation(usable, best=3).toPandas(), peers) is None


def test_blocks_are_read_not_shuffled_to_their_pairs(spark, monkeypatch):
    """Shuffled blocks would be written once per other block, so disk would grow with the square of the tickers."""
    rows = [(f"T{t:02d}", day(f"2024-01-{d:02d}"), 1.0, 10.0 + (t * d * d) % 17) for t in range(80) for d in range(1, 12) if (t + d) % 7]
    usable = bars_frame(spark, rows)
    whole = C.return_correlation(usable).toPandas()
    monkeypatch.setattr(C, "MIN_BLOCK_TICKERS", 9)
    spark.conf.set(C.BLOCK_CELLS_KEY, "99")
    try:
        pairs = C.return_correlation(usable)
    finally:
        spark.conf.unset(C.BLOCK_CELLS_KEY)
    assert "Exchange" not in pairs._jdf.queryExecution().toString()
    assert mismatch(pairs.toPandas(), whole) is None
