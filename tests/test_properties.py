"""Properties of the return and correlation operators on generated panels."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barlytics.operators import correlation as C
from barlytics.operators import quality as Q
from barlytics.operators import returns as R
from tests.conftest import bars_frame, day

DATES = [f"2024-01-{d:02d}" for d in range(1, 21)]

panels = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", "D", "E"]),
        st.sampled_from(DATES),
        st.one_of(st.none(), st.floats(min_value=1, max_value=1000, allow_nan=False).map(lambda x: round(x, 2))),
    ),
    min_size=5,
    max_size=60,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows, scale=1.0):
    return bars_frame(spark, [(t, day(d), 1.0, None if c is None else c * scale) for t, d, c in rows])


@SETTINGS
@given(panels)
def test_correlation_symmetric_bounded_unit_diagonal(spark, rows):
    pairs = {(r.stock_1, r.stock_2): r.correlation for r in C.return_correlation(Q.usable_bars(_frame(spark, rows))).collect()}
    for (a, b), v in pairs.items():
        assert -1.0 <= v <= 1.0
        assert pairs[(b, a)] == pytest.approx(v, abs=1e-9)
        if a == b:
            assert v == 1.0


@SETTINGS
@given(panels)
def test_returns_ignore_price_scale_and_partitioning(spark, rows):
    base = R.month_end_returns(R.daily_returns(Q.usable_bars(_frame(spark, rows)))).collect()
    scaled = R.month_end_returns(R.daily_returns(Q.usable_bars(_frame(spark, rows, 8.0).repartition(7)))).collect()
    a = {(r.ticker, r.month): r.monthly_return for r in base}
    b = {(r.ticker, r.month): r.monthly_return for r in scaled}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-9)


@SETTINGS
@given(panels)
def test_compounded_daily_returns_equal_cumulative_return(spark, rows):
    usable = Q.usable_bars(_frame(spark, rows))
    cum = {r.ticker: r.return_pct for r in R.cumulative_return(usable).collect()}
    series = {}
    for r in R.daily_returns(usable).collect():
        series.setdefault(r.ticker, []).append((r.date, r.close, r.daily_return))
    for t, pct in cum.items():
        points = sorted(series[t])
        if pct is None or any(c is None for _, c, _ in points):
            continue
        growth = math.prod(1 + r for _, _, r in points[1:])
        assert (growth - 1) * 100 == pytest.approx(pct, rel=1e-9, abs=1e-9)


def test_blocked_correlation_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for t in range(40):
        price = 100.0
        for d in range(60):
            price *= 1 + rng.normal(0, 0.02)
            if rng.random() > 0.15:
                rows.append((f"T{t:02d}", day("2024-01-01").replace(day=1) + __import__("datetime").timedelta(days=d), 1.0, round(price, 2)))
    usable = Q.usable_bars(bars_frame(spark, rows))
    got = {(r.stock_1, r.stock_2): r.correlation for r in C.price_correlation(usable).collect()}
    closes = {}
    for t, d, _, c in rows:
        closes.setdefault(t, {})[d] = c
    names = sorted(closes)
    for a in names[:8]:
        for b in names:
            common = sorted(set(closes[a]) & set(closes[b]))
            x = np.array([closes[a][d] for d in common])
            y = np.array([closes[b][d] for d in common])
            assert got[(a, b)] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
