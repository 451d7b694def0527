"""Streaming jobs: the final state equals the batch result, also across a stop
and restart from the same checkpoint, and replaying adds nothing twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.operators import market as M
from barlytics.operators import quality as Q
from barlytics.streaming import bars as B
from barlytics.streaming.updates import read_updates, update_writer
from tests.compare import mismatch
from tests.conftest import bars_frame, day


def _chunks():
    d1, d2, d3 = day("2024-01-02"), day("2024-01-03"), day("2024-01-04")
    return [
        [("A", d1, 10.0, 11.0, 12.0, 9.0, 100, "2024-01"), ("B", d1, 5.0, 4.0, 6.0, 3.0, 50, "2024-01"),
         ("U", d2, 1.0, 1.0, 1.0, 1.0, 1, "2024-01"), ("U", d2, 2.0, 3.0, 3.0, 2.0, 1, "2024-01")],
        [("A", d2, 11.0, 10.0, 12.0, 9.0, None, "2024-01"), ("B", None, 5.0, None, 6.0, 3.0, 50, None),
         ("A", d2, 11.0, 10.0, 12.0, 9.0, None, "2024-01")],
        [("A", d1, 10.0, 10.5, 12.0, 9.0, 100, "2024-01"), ("B", d3, 4.0, 4.0, 4.5, 4.5, 70, "2024-02"),
         ("U", d2, 5.0, 6.0, 7.0, 4.0, 2, "2024-01")],
    ]


def _land(spark, landing, chunk, index):
    os.makedirs(landing, exist_ok=True)
    path = f"{landing}/chunk-{index:03d}"
    bars_frame(spark, chunk).coalesce(1).write.mode("overwrite").parquet(path)
    stamp = 1_700_000_000 + index
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (stamp, stamp))


def _run_in_two_parts(spark, scratch, run):
    chunks = _chunks()
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    _land(spark, landing, chunks[0], 0)
    run(B.read_bar_stream(spark, landing + "/*"), out, ckpt)
    for i, chunk in enumerate(chunks[1:], start=1):
        _land(spark, landing, chunk, i)
    run(B.read_bar_stream(spark, landing + "/*"), out, ckpt)
    # A third start with nothing new must change nothing.
    run(B.read_bar_stream(spark, landing + "/*"), out, ckpt)
    all_rows = [r for c in chunks for r in c]
    return out, bars_frame(spark, all_rows)


def test_latest_bars_and_breadth_across_restart(spark, scratch):
    out, everything = _run_in_two_parts(spark, scratch, B.run_latest_bars)
    assert mismatch(B.read_latest_bars(spark, out).toPandas(), M.latest_bars(everything).toPandas()) is None
    assert mismatch(B.read_market_breadth(spark, out).toPandas(), M.market_breadth(everything).toPandas()) is None


def test_latest_bars_between_batches(spark, scratch):
    """After every batch each ticker seen so far has all rows of its latest date, late rows or not."""
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    seen = []
    for i, chunk in enumerate([*_chunks(), [("A", day("2024-01-01"), 1.0, 1.0)], [("U", day("2024-01-03"), 2.0, None)]]):
        _land(spark, landing, chunk, i)
        B.run_latest_bars(B.read_bar_stream(spark, landing + "/*"), out, ckpt)
        seen += chunk
        assert mismatch(B.read_latest_bars(spark, out).toPandas(), M.latest_bars(bars_frame(spark, seen)).toPandas()) is None


def test_updates_stay_few_and_survive_a_crash(spark, scratch):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    write, state = update_writer(scratch, "k", whole_every=3), {}
    for n in range(14):
        changed = {f"k{n % 5}": [n, n + 1], f"k{n % 2}": [n]}
        rows = spark.createDataFrame([(k, v) for k, vs in changed.items() for v in vs], schema)
        if n in (7, 8):
            broken = rows.withColumn("v", F.when(F.col("v") == n, F.raise_error(F.lit("lost"))).otherwise(F.col("v")).cast("long"))
            with pytest.raises(Exception, match="lost"):
                write(broken, n)
            assert current(spark, scratch, schema) == state
        write(rows, n)
        if n == 8:  # the stream repeats a batch whose end it did not record, also after a restart
            write = update_writer(scratch, "k", whole_every=3)
            write(rows, n)
        state |= {k: sorted(vs) for k, vs in changed.items()}
        assert current(spark, scratch, schema) == state
    left = sorted(int(f.split("=")[1]) for f in os.listdir(scratch) if f.startswith("batch="))
    assert [n for n in left if n > 8] == [9, 10, 11, 12, 13] and 8 in left


def current(spark, out, schema):
    found = {}
    for r in read_updates(spark, out, "k", schema).collect():
        found[r.k] = sorted([*found.get(r.k, []), r.v])
    return found


def test_ticker_averages_across_restart(spark, scratch):
    out, everything = _run_in_two_parts(spark, scratch, B.run_ticker_averages)
    assert mismatch(B.read_ticker_averages(spark, out).toPandas(), M.ticker_averages(everything).toPandas()) is None


def test_quarantine_across_restart(spark, scratch):
    out, everything = _run_in_two_parts(spark, scratch, B.run_bar_quarantine)
    assert mismatch(B.read_quarantine(spark, out).toPandas(), Q.quarantine_bad_bars(everything).toPandas()) is None
    assert B.read_clean(spark, out).count() + B.read_quarantine(spark, out).count() == everything.count()


def test_backlog_of_files_is_read_together(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i, chunk in enumerate(_chunks()):
        _land(spark, landing, chunk, i)
    B.run_ticker_averages(B.read_bar_stream(spark, landing + "/*"), out, f"{scratch}/checkpoint")
    assert [f for f in os.listdir(out) if f.startswith("batch=")] == ["batch=0"]


def test_backlog_of_several_files_a_core_saves_its_state_once(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    files = 2 * spark.sparkContext.defaultParallelism
    bars = bars_frame(spark, [(f"T{i}", day("2024-01-02"), 1.0, 2.0) for i in range(files)])
    bars.withColumn("part", F.col("ticker")).write.partitionBy("part").parquet(landing)
    B.run_ticker_averages(B.read_bar_stream(spark, landing + "/*"), out, f"{scratch}/checkpoint")
    assert [f for f in os.listdir(out) if f.startswith("batch=")] == ["batch=0"]
    assert B.read_ticker_averages(spark, out).count() == files
