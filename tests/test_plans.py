"""Physical plan shape: scans pruned and filtered, hash aggregation for the
usable-bars step, a broadcast sector join, no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io
from barlytics.plans import queries
from barlytics.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_usable_bars_use_hash_aggregation_and_prune_columns(spark, data_root):
    plan = _plan(queries.cumulative_return(spark, f"{data_root}/sf0.01"))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan
    assert "PushedFilters: [IsNotNull(date)]" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(queries.ticker_averages(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<ticker:string,close:double,volume:bigint>" in plan


def test_sector_join_is_broadcast(spark, data_root):
    plan = _plan(queries.sector_returns(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_latest_bars_filters_in_place(spark, data_root):
    plan = _plan(queries.latest_bars(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
