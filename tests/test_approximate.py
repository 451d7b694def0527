"""Approximate reports checked against exact answers computed in Python."""

from __future__ import annotations

import math

import duckdb

from barlytics.plans import queries


def test_distinct_tickers_by_month_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r.month: r.tickers for r in queries.approx_distinct_tickers_by_month(spark, folder).collect()}
    exact = dict(
        duckdb.connect()
        .execute(
            f"select strftime(date, '%Y-%m'), count(distinct ticker) from '{folder}/price_bars.parquet' "
            "where date is not null group by 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    close = sum(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    assert close >= 0.95 * len(exact)
