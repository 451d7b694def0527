"""Risk measures on small price histories worked out by hand."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from barlytics.operators import quality as Q
from barlytics.operators import returns as R
from barlytics.operators import risk as K
from tests.conftest import bars_frame, day, sectors_frame


def closes(spark, series):
    """Usable bars from {ticker: {date: close}}."""
    return Q.usable_bars(bars_frame(spark, [(t, day(d), 1.0, c) for t, s in series.items() for d, c in s.items()]))


def test_drawdown(spark):
    got = K.drawdown(
        closes(
            spark,
            {
                "A": {"2024-01-01": 100.0, "2024-01-02": 80.0, "2024-01-03": 120.0, "2024-01-04": 60.0, "2024-01-05": 0.0},
                "UP": {"2024-01-01": 1.0, "2024-01-02": None, "2024-01-03": 2.0},
                "NONE": {"2024-01-01": None},
                # Two falls of a half: the earlier trough counts, from the later of two equal peaks.
                "TIE": {"2024-01-01": 10.0, "2024-01-02": 10.0, "2024-01-03": 5.0, "2024-01-04": 20.0, "2024-01-05": 10.0},
            },
        )
    )
    rows = {r.ticker: (r.drawdown_pct, r.peak_date, r.trough_date) for r in got.collect()}
    assert rows == {
        "A": (50.0, day("2024-01-03"), day("2024-01-04")),
        "UP": (0.0, None, None),
        "NONE": (None, None, None),
        "TIE": (50.0, day("2024-01-02"), day("2024-01-03")),
    }


def test_rolling_volatility_counts_returns_not_bars(spark):
    start = dt.date(2024, 1, 1)
    prices = [100.0, 110.0, 0.0, 50.0, 55.0, 44.0, 66.0]
    bars = closes(spark, {"A": {str(start + dt.timedelta(i)): p for i, p in enumerate(prices)}})
    got = [r.volatility_3 for r in K.rolling_volatility(R.daily_returns(bars), 3).orderBy("date").collect()]
    # Returns: none, 0.1, -1, none (after a zero), 0.1, -0.2, 0.5.
    assert got[:4] == [None] * 4
    assert got[4:] == pytest.approx([statistics.stdev(x) for x in ([0.1, -1, 0.1], [-1, 0.1, -0.2], [0.1, -0.2, 0.5])])


def test_trailing_returns_use_calendar_months(spark):
    bars = closes(spark, {"A": {"2023-12-29": 50.0, "2024-02-29": 80.0, "2024-03-01": 90.0, "2024-03-31": 100.0}})
    row = K.trailing_returns(bars).collect()[0]
    assert (row.as_of, row.return_1m_pct, row.return_3m_pct, row.return_6m_pct) == (dt.date(2024, 3, 31), 25.0, 100.0, None)


def test_market_beta(spark):
    bars = closes(
        spark,
        {
            "X": {"2024-01-01": 100.0, "2024-01-02": 120.0, "2024-01-03": 120.0},
            "Y": {"2024-01-01": 100.0, "2024-01-02": 100.0, "2024-01-03": 100.0},
            "UNKNOWN": {"2024-01-01": 1.0, "2024-01-02": 9.0},
            "NEW": {"2024-01-03": 5.0},
        },
    )
    rows = {r.ticker: (r.days, r.beta) for r in K.market_beta(bars).collect()}
    assert rows == {"X": (2, pytest.approx(2.0)), "Y": (2, pytest.approx(0.0))}


def test_sector_index(spark):
    bars = closes(
        spark,
        {
            "X": {"2024-01-01": 100.0, "2024-01-02": 110.0, "2024-01-03": 99.0},
            "Y": {"2024-01-01": 100.0, "2024-01-02": 130.0, "2024-01-03": 130.0},
        },
    )
    sheet = sectors_frame(spark, [("X Co", "TECH", "X"), ("Y Co", "TECH", "G: y "), ("N", None, "X")])
    rows = [(r.members, r.day_return, r.index_level) for r in K.sector_index(bars, sheet).orderBy("day").collect()]
    assert rows == [(2, pytest.approx(0.2), pytest.approx(120.0)), (2, pytest.approx(-0.05), pytest.approx(114.0))]


def test_weekly_bars(spark):
    rows = [
        ("A", day("2024-12-30"), None, 10.0, 12.0, 9.0, 5),
        ("A", day("2025-01-01"), 11.0, 13.0, 14.0, 8.0, 7),
        ("A", day("2025-01-05"), 12.0, None, None, None, None),
        ("A", day("2025-01-06"), 1.0, 2.0, 3.0, 0.5, 1),
    ]
    got = [tuple(r) for r in K.weekly_bars(Q.usable_bars(bars_frame(spark, rows))).orderBy("week_start").collect()]
    assert got == [
        ("A", dt.date(2024, 12, 30), 3, 11.0, 14.0, 8.0, 13.0, 12),
        ("A", dt.date(2025, 1, 6), 1, 1.0, 3.0, 0.5, 2.0, 1),
    ]
