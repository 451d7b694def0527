"""Reading snapshot files straight from a folder (batch and stream) and the command line."""

from __future__ import annotations

import os
from barlytics.streaming import snapshots as S

RECORD = "- {{Ticker: {t}, close: {c}, date: '2024-01-0{d} 05:30:00'}}\n"


def _write(folder, rel, text):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_binary_file_stream_ingests_new_files_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    _write(landing, "2024-01/a.yaml", RECORD.format(t="A", c=1.0, d=2))
    S.run_snapshot_ingest(S.snapshot_file_stream(spark, landing), out, ckpt)
    _write(landing, "2024-01/b.yaml", RECORD.format(t="B", c=2.0, d=3))
    S.run_snapshot_ingest(S.snapshot_file_stream(spark, landing), out, ckpt)
    S.run_snapshot_ingest(S.snapshot_file_stream(spark, landing), out, ckpt)
    got = sorted((r.ticker, r.close) for r in S.read_ingested_bars(spark, out).collect())
    assert got == [("A", 1.0), ("B", 2.0)]
