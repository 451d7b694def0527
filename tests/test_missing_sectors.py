"""Sectors found from price moves: hidden ones come back, and odd tickers have defined results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from barlytics.functions.keys import symbol_key, ticker_key
from barlytics.operators import quality as Q
from barlytics.operators.missing_sectors import completed_sheet, missing_sectors
from barlytics.sources import tables as T
from tests.conftest import bars_frame, day, sectors_frame


def test_hidden_sectors_come_back(spark, data_root):
    """Of tickers with a year of returns, in sectors with 20 others, at least 70 % get their sector back."""
    folder = f"{data_root}/sf0.1"
    bars, sheet = T.price_bars(spark, folder), T.sector_map(spark, folder)
    usable = Q.usable_bars(bars)
    bars_by_key = {r.k: r.n for r in usable.groupBy(ticker_key("ticker").alias("k")).agg(F.count("close").alias("n")).collect()}
    sectors = defaultdict(set)
    for r in sheet.where("sector IS NOT NULL").select(symbol_key("symbol").alias("k"), "sector").collect():
        if r.k in bars_by_key:
            sectors[r.k].add(r.sector)
    hidden = set(random.Random(1).sample(sorted(sectors), len(sectors) // 10))
    left = Counter(s for k, own in sectors.items() if k not in hidden for s in own)
    known = F.coalesce(~symbol_key("symbol").isin(list(hidden)), F.lit(True))
    found = missing_sectors(bars, usable, sheet.withColumn("sector", F.when(known, F.col("sector"))))
    got = {r.k: r.sector for r in found.select(ticker_key("ticker").alias("k"), "sector").collect()}
    measured = [k for k in hidden if bars_by_key[k] > 250 and any(left[s] >= 20 for s in sectors[k])]
    assert len(measured) >= 50 and sum(got[k] in sectors[k] for k in measured) >= 0.7 * len(measured)


def test_odd_tickers(spark):
    rng = random.Random(2)
    moves = {"OIL": [rng.uniform(-0.03, 0.03) for _ in range(60)], "TEA": [rng.uniform(-0.03, 0.03) for _ in range(60)]}
    rows = []
    for ticker, sector in {"O1": "OIL", "O2": "OIL", "O3": "OIL", "T1": "TEA", "T2": "TEA", "new one ": "TEA", "UNKNOWN": "TEA"}.items():
        close = 100.0
        for k, move in enumerate(moves[sector]):
            close *= 1 + move + rng.uniform(-0.002, 0.002)
            rows.append((ticker, day(f"2024-{1 + k // 28:02d}-{1 + k % 28:02d}"), 1.0, close))
    rows += [("STILL", day("2024-01-01"), 1.0, 5.0), ("STILL", day("2024-01-02"), 1.0, 5.0), ("EMPTY", None, 1.0, 5.0)]
    rows += [("SHORT", day("2024-01-01"), 1.0, 5.0), ("SHORT", day("2024-01-02"), 1.0, 6.0)]
    bars = bars_frame(spark, rows)
    sheet = sectors_frame(spark, [(f"{k} Co", s, f"{k} Co: {k}") for k, s in {"O1": "OIL", "O2": "OIL", "O3": "OIL", "T1": "TEA", "T2": "TEA", "SHORT": None}.items()])
    found = missing_sectors(bars, Q.usable_bars(bars), sheet)
    assert {r.ticker: r.sector for r in found.collect()} == {"new one ": "TEA", "STILL": None, "EMPTY": None, "SHORT": "OIL"}
    assert completed_sheet(sheet, found).count() == sheet.count() + 2
    nothing = missing_sectors(bars, Q.usable_bars(bars), sheet.limit(0))
    assert {r.sector for r in nothing.collect()} == {None}
