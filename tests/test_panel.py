"""The worked panel: six tickers over four days with a gap, a NULL close, a flat
series and a one-bar ticker.  Expected values are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barlytics.operators import correlation as C
from barlytics.operators import market as M
from barlytics.operators import quality as Q
from barlytics.operators import returns as R
from barlytics.operators import sectors as S
from tests.conftest import bars_frame, day, sectors_frame

DAYS = ["2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02"]
CLOSES = {
    "AAA": [100, 110, 99, 118.8],
    "B&B": [50, 45, 49.5, 39.6],
    "FLAT": [10, 10, 10, 10],
    "GAP": [20, "-", 22, 11],
    "NUL": [40, None, 44, 22],
    "ONE": ["-", "-", "-", 5],
}
SHEET = [
    ("A Co", "TECH", "A CO: AAA"),
    ("B and B", "TECH", "b&b "),
    ("Flat Co", "UTIL", "X: Y: FLAT"),
    ("Nul Co", "UTIL", "NUL"),
    ("Zed", "MINING", "ZZZ"),
]


@pytest.fixture(scope="module")
def panel(spark):
    rows = []
    for ticker, closes in CLOSES.items():
        for d, c in zip(DAYS, closes):
            if c == "-":
                continue
            rows.append((ticker, day(d), 10.0, None if c is None else float(c)))
    return bars_frame(spark, rows)


@pytest.fixture(scope="module")
def sheet(spark):
    return sectors_frame(spark, SHEET)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_volatility(panel):
    vol = as_dict(R.volatility(R.daily_returns(Q.usable_bars(panel))), "ticker", "volatility")
    assert vol["AAA"] == pytest.approx(0.152753, abs=1e-6)
    assert vol["B&B"] == pytest.approx(0.152753, abs=1e-6)
    assert vol["FLAT"] == 0
    assert vol["GAP"] == pytest.approx(0.424264, abs=1e-6)
    assert vol["NUL"] == pytest.approx(0.321455, abs=1e-6)
    assert vol["ONE"] is None


def test_cumulative_return(panel):
    cum = as_dict(R.cumulative_return(Q.usable_bars(panel)), "ticker", "return_pct")
    assert cum == pytest.approx({"AAA": 18.8, "B&B": -20.8, "FLAT": 0.0, "GAP": -45.0, "NUL": -45.0})


def test_month_end_returns(panel):
    rows = R.month_end_returns(R.daily_returns(Q.usable_bars(panel))).collect()
    got = {(r.ticker, r.month): r.monthly_return for r in rows}
    expected = {
        ("AAA", "2024-01"): 10, ("AAA", "2024-02"): 20,
        ("B&B", "2024-01"): -10, ("B&B", "2024-02"): -20,
        ("FLAT", "2024-01"): 0, ("FLAT", "2024-02"): 0,
        ("GAP", "2024-01"): None, ("GAP", "2024-02"): -50,
        ("NUL", "2024-01"): 0, ("NUL", "2024-02"): -50,
        ("ONE", "2024-02"): None,
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (got[k] is None) if v is None else got[k] == pytest.approx(v, abs=1e-9)


def test_sector_returns_drop_unmapped_and_empty_sectors(panel, sheet):
    got = as_dict(S.sector_returns(R.cumulative_return(Q.usable_bars(panel)), sheet), "sector", "avg_return_pct")
    assert got == pytest.approx({"TECH": -1.0, "UTIL": -22.5})


def test_market_breadth_equal_is_red(panel):
    row = M.market_breadth(panel).first()
    assert (row.green_count, row.red_count) == (4, 2)


def test_market_breadth_empty_is_null(spark):
    row = M.market_breadth(bars_frame(spark, [])).first()
    assert (row.green_count, row.red_count) == (None, None)


def test_return_correlation(panel):
    pairs = {(r.stock_1, r.stock_2): r.correlation for r in C.return_correlation(Q.usable_bars(panel)).collect()}
    names = {"AAA", "B&B", "GAP", "NUL"}
    assert set(pairs) == {(a, b) for a in names for b in names}
    assert pairs[("AAA", "B&B")] == pytest.approx(-1.0)
    assert pairs[("GAP", "NUL")] == pytest.approx(1.0)
    for a in names:
        assert pairs[(a, a)] == 1.0
        for b in names:
            assert pairs[(a, b)] == pytest.approx(pairs[(b, a)])


def test_attach_sector_keeps_unmatched(panel, sheet):
    rows = S.attach_sector(R.cumulative_return(Q.usable_bars(panel)), sheet).collect()
    by = {r.ticker: r.sector for r in rows}
    assert by["GAP"] is None and by["B&B"] == "TECH" and by["FLAT"] == "UTIL"
    assert len(rows) == 5


def test_unpriced_and_unmapped(panel, sheet):
    assert {r.symbol for r in S.unpriced_symbols(sheet, panel).collect()} == {"ZZZ"}
    assert {r.ticker: r.bars for r in S.unmapped_tickers(panel, sheet).collect()} == {"GAP": 3, "ONE": 1}


def test_calendar_month_returns(panel):
    rows = R.calendar_month_returns(Q.usable_bars(panel)).collect()
    got = {(r.ticker, r.month): r.month_return_pct for r in rows}
    # January: last close against the first close; February: against January's last.
    assert got[("AAA", "2024-01")] == pytest.approx(10.0)
    assert got[("AAA", "2024-02")] == pytest.approx(8.0)
    assert got[("NUL", "2024-01")] == pytest.approx(0.0)
    assert got[("NUL", "2024-02")] == pytest.approx(-45.0)


def test_cumulative_return_series_is_a_running_sum(panel):
    usable = Q.usable_bars(panel)
    rows = R.cumulative_return_series(R.daily_returns(usable), R.cumulative_return(usable), 2).collect()
    assert {r.ticker for r in rows} == {"AAA", "FLAT"}
    aaa = [r.running_return for r in sorted(rows, key=lambda r: r.date) if r.ticker == "AAA"]
    assert aaa[0] is None
    assert aaa[1:] == pytest.approx([0.1, 0.0, 0.2])


def test_usable_bars_drop_conflicts_and_keep_repeats(spark):
    d1, d2 = day("2024-01-02"), day("2024-01-03")
    bars = bars_frame(
        spark,
        [
            ("X", d1, 1.0, 2.0), ("X", d1, 1.0, 2.0),  # exact repeat: kept once
            ("X", d2, 1.0, 3.0), ("X", d2, 1.0, 3.5),  # conflicting rows: day dropped
            ("X", None, 1.0, 9.0),  # no date: never usable
            ("x", d2, 1.0, 4.0),  # another ticker text
        ],
    )
    got = sorted((r.ticker, r.date, r.close) for r in Q.usable_bars(bars).collect())
    assert got == [("X", d1, 2.0), ("x", d2, 4.0)]


def test_duplicate_bars_counts(spark):
    d1 = day("2024-01-02")
    bars = bars_frame(spark, [("X", d1, 1.0, 2.0), ("X", d1, 1.0, 2.0), ("Y", d1, None, 1.0), ("Y", d1, None, 1.5)])
    got = {r.ticker: (r.row_count, r.distinct_rows) for r in Q.duplicate_bars(bars).collect()}
    assert got == {"X": (2, 1), "Y": (2, 2)}


def test_quarantine_reasons_in_order(spark):
    d = day("2024-03-04")
    bars = bars_frame(
        spark,
        [
            ("A", None, 1.0, None),
            ("B", d, 1.0, None),
            ("C", d, 1.0, 0.0, 2.0, 1.0, 5, "2024-03"),
            ("D", d, 1.0, 2.0, 1.0, 3.0, 5, "2024-03"),
            ("E", d, 1.0, 2.0, 3.0, 1.0, 5, "2024-02"),
            ("F", d, 1.0, 2.0, 3.0, 1.0, 5, "2024-03"),
        ],
    )
    got = {r.ticker: r.reason for r in Q.quarantine_bad_bars(bars).collect()}
    assert got == {"A": "null_date", "B": "null_close", "C": "bad_close", "D": "high_below_low", "E": "month_mismatch"}
    assert Q.clean_bars(bars).count() + len(got) == bars.count()


def test_ticker_coverage_counts_missing_market_days(spark):
    bars = bars_frame(
        spark,
        [("A", day(d), 1.0, 1.0) for d in ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]]
        + [("B", day("2024-01-01"), 1.0, 1.0), ("B", day("2024-01-04", "00:00:00"), 1.0, 1.0)],
    )
    got = {r.ticker: (r.days, r.missing_days) for r in Q.ticker_coverage(bars).collect()}
    assert got == {"A": (4, 0), "B": (2, 2)}


def test_format_report_rounds_half_even(spark):
    avgs = spark.createDataFrame(
        [("A", 0.125, 1234567.5), ("B", 1234.5, 2.5), ("C", None, None), ("D", -3.456, -1500.0)],
        "ticker string, avg_price double, avg_volume double",
    )
    got = {r.ticker: (r.avg_price_text, r.avg_volume_text) for r in M.format_report(avgs).collect()}
    assert got["A"] == ("₹0.12", "1,234,568")
    assert got["B"] == ("₹1234.50", "2")
    assert got["C"] == (None, None)
    assert got["D"] == ("₹-3.46", "-1,500")


def test_symbol_keys(spark):
    sheet = sectors_frame(
        spark,
        [("c", "S", "Co: abc "), ("c", "S", "\tABC "), ("c", "S", "G: Co: abc"), ("c", "S", None), ("c", "S", "a:b")],
    )
    keys = [r.ticker_key for r in S.normalize_symbols(sheet).collect()]
    assert keys == ["ABC", "ABC", "ABC", None, "A:B"]


def test_conflicting_symbols(spark):
    sheet = sectors_frame(
        spark, [("a", "BANKING", "A: X"), ("b", "IT", "x "), ("c", None, "X"), ("d", "IT", "Y"), ("e", "IT", "y")]
    )
    rows = S.conflicting_symbols(sheet).collect()
    assert [(r.ticker_key, r.sectors, r.sheet_rows) for r in rows] == [("X", ["BANKING", "IT"], 3)]


def test_with_min_history(spark):
    bars = bars_frame(spark, [("A", None, 1.0, 1.0), ("A", day("2024-01-01"), 1.0, None), ("B", day("2024-01-01"), 1.0, 1.0)])
    assert sorted(r.ticker for r in R.with_min_history(bars, 2).collect()) == ["A", "A"]


def test_global_rank_matches_row_number(spark):
    from pyspark.sql import Window

    from barlytics.operators.ranking import global_rank

    df = spark.range(0, 500).select(
        F.concat(F.lit("T"), F.col("id").cast("string")).alias("ticker"),
        F.when(F.col("id") % 7 == 0, None).otherwise((F.col("id") * 37 % 101).cast("double")).alias("return_pct"),
    ).repartition(6)
    order = [F.desc_nulls_last("return_pct"), F.asc("ticker")]
    got = {r.ticker: r.rank for r in global_rank(df, order).collect()}
    want = {r.ticker: r.rn for r in df.select("ticker", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_format_returns_text_and_direction(spark):
    report = spark.createDataFrame(
        [("A", 12.345), ("B", -0.125), ("C", 0.0), ("D", None)], "ticker string, avg_return_pct double"
    )
    got = {r.ticker: (r.avg_return_pct_text, r.direction) for r in M.format_returns(report).collect()}
    assert got == {"A": ("12.35%", "gain"), "B": ("-0.12%", "loss"), "C": ("0.00%", "flat"), "D": (None, None)}


def test_read_sectors_csv(spark, scratch):
    from barlytics.sources.tables import read_sectors

    path = f"{scratch}/sheet.csv"
    with open(path, "w") as fh:
        fh.write("COMPANY,sector,Symbol\nA Co,BANKING,A Co: AAA\nB Co,,BBB\n")
    rows = [tuple(r) for r in read_sectors(spark, path).collect()]
    assert rows == [("A Co", "BANKING", "A Co: AAA"), ("B Co", None, "BBB")]


def test_peers_and_sector_pairs_agree_with_all_pairs(spark, panel):
    usable = Q.usable_bars(panel)
    every = {(r.stock_1, r.stock_2): r.correlation for r in C.return_correlation(usable).collect()}
    peers = C.top_correlated_peers(C.return_correlation(usable, best=2), 2).collect()
    for one in {a for a, _ in every}:
        others = sorted((-round(c, 12), b) for (a, b), c in every.items() if a == one and b != one)
        assert [r.stock_2 for r in sorted(peers, key=lambda r: r.rank) if r.stock_1 == one] == [b for _, b in others[:2]]
    sheet = sectors_frame(spark, [*SHEET, ("Gap Co", "TECH", "GAP"), ("Gap Co", "TECH", "gap"), ("Gap Co", "UTIL", "GAP")])
    pairs = C.sector_pair_correlation(usable, sheet)
    members = {"TECH": {"AAA", "B&B", "GAP"}, "UTIL": {"FLAT", "NUL", "GAP"}}
    want = {(s, a, b): c for s, m in members.items() for (a, b), c in every.items() if a in m and b in m}
    got = {(r.sector, r.stock_1, r.stock_2): r.correlation for r in pairs.collect()}
    assert got == pytest.approx(want) and pairs.count() == len(want)
    means = {r.sector: (r.avg_correlation, r.pairs) for r in C.sector_avg_correlation(pairs).collect()}
    tech = [c for (s, a, b), c in want.items() if s == "TECH" and a < b]
    assert means["TECH"] == (pytest.approx(sum(tech) / len(tech)), len(tech))


def test_usable_bars_compare_every_column(spark):
    d = day("2024-01-01")
    rows = [
        ("SWAP", d, None, 5.0), ("SWAP", d, 5.0, None),
        ("MONTH", d, 1.0, 1.0, None, None, 1, "2024-01"), ("MONTH", d, 1.0, 1.0, None, None, 1, "2023-12"),
        ("SAME", d, 1.0, None), ("SAME", d, 1.0, None),
        *[("UNKNOWN", d, 1.0, float(i)) for i in range(500)],
    ]
    assert [(r.ticker, r.open, r.close) for r in Q.usable_bars(bars_frame(spark, rows)).collect()] == [("SAME", 1.0, None)]


def test_growth_consistency(spark):
    changes = {"UP": [1.0, 2.0, None, 3.0, -4.0], "FLAT": [0.0, None], "DOWN": [-1.0, -2.0, 0.0, -3.0, 5.0]}
    rows = [(t, f"2024-{m:02d}", c) for t, s in changes.items() for m, c in enumerate(s, 1)]
    monthly = spark.createDataFrame(rows, "ticker string, month string, month_return_pct double")
    assert {tuple(r) for r in R.growth_consistency(monthly).collect()} == {
        ("UP", 4, 3, 1, 2, 1, -4.0),
        ("FLAT", 1, 0, 0, 0, 0, 0.0),
        ("DOWN", 5, 1, 3, 1, 2, -3.0),
    }


def test_correlation_matrix_with_given_columns(panel):
    pairs = C.return_correlation(Q.usable_bars(panel))
    matrix = C.correlation_matrix(pairs, ["AAA", "B&B"])
    assert matrix.columns == ["stock_1", "AAA", "B&B"]
    row = {r.stock_1: r for r in matrix.collect()}["AAA"]
    assert row["B&B"] == pytest.approx(-1.0)
