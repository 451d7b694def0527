"""Market-wide views: latest bars, breadth, averages and summaries.

"Today" is each ticker's own latest date.  A bar is green when its close is
above its open and red otherwise (equal is red); a bar missing either price
counts in neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.config import bounded_broadcast


def green(c_open: Column | None = None, c_close: Column | None = None) -> Column:
    o = F.col("open") if c_open is None else c_open
    c = F.col("close") if c_close is None else c_close
    return F.when(c > o, 1).otherwise(0)


def red(c_open: Column | None = None, c_close: Column | None = None) -> Column:
    o = F.col("open") if c_open is None else c_open
    c = F.col("close") if c_close is None else c_close
    return F.when(c <= o, 1).otherwise(0)


def latest_dates(bars: DataFrame) -> DataFrame:
    """Each ticker's greatest non-NULL date (partial aggregation per task)."""
    return bars.where(F.col("date").isNotNull()).groupBy("ticker").agg(F.max("date").alias("date"))


def latest_bars(bars: DataFrame) -> DataFrame:
    """Every row of each ticker dated on that ticker's latest date (ties kept).

    The latest dates (one row per ticker) are broadcast when their count is
    checked small, so the bars are filtered in place with no shuffle; beyond
    the bound the semi join shuffles on (ticker, date), which spreads a large
    ticker over its dates.
    """
    return bars.join(bounded_broadcast(latest_dates(bars)), ["ticker", "date"], "left_semi")


def breadth(rows: DataFrame) -> DataFrame:
    """One row: green_count and red_count over ``rows`` (NULL for no rows)."""
    return rows.agg(
        F.sum(green()).cast("bigint").alias("green_count"), F.sum(red()).cast("bigint").alias("red_count")
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Green and red counts over each ticker's latest bars."""
    return breadth(latest_bars(bars))


def daily_breadth(usable: DataFrame) -> DataFrame:
    """Per calendar day with usable bars: bars, green and red counts."""
    return usable.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum(green()).cast("bigint").alias("green"),
        F.sum(red()).cast("bigint").alias("red"),
    )


def ticker_averages(bars: DataFrame) -> DataFrame:
    """Mean close and mean volume per ticker over all rows (NULLs skipped)."""
    return bars.groupBy("ticker").agg(F.avg("close").alias("avg_price"), F.avg("volume").alias("avg_volume"))


def share(part: Column, other: Column) -> Column:
    """100 * part / (part + other); NULL when the sum is 0 or NULL."""
    return F.try_divide(part * 100.0, part + other)


def market_summary(bars: DataFrame, cumulative: DataFrame) -> DataFrame:
    """One row: breadth counts and shares, mean close and volume, mean cumulative return.

    One pass over the bars gives counts and sums by ticker and day, which add up to the means and,
    for each ticker's latest day, to the breadth.
    """
    sums = {"close_sum": F.sum("close"), "close_n": F.count("close"), "volume_sum": F.sum("volume"), "volume_n": F.count("volume")}
    counts = {"green": F.sum(green()), "red": F.sum(red())}
    days = bars.groupBy("ticker", "date").agg(*[c.alias(name) for name, c in (sums | counts).items()])
    latest = [F.max_by(F.when(F.col("date").isNotNull(), F.col(c)), "date").alias(c) for c in counts]
    tickers = days.groupBy("ticker").agg(*[F.sum(c).alias(c) for c in sums], *latest)
    market = tickers.agg(
        F.sum("green").cast("bigint").alias("green_count"),
        F.sum("red").cast("bigint").alias("red_count"),
        F.try_divide(F.sum("close_sum"), F.sum("close_n")).alias("avg_close"),
        F.try_divide(F.sum("volume_sum").cast("double"), F.sum("volume_n")).alias("avg_volume"),
    )
    both = market.unionByName(cumulative.agg(F.avg("return_pct").alias("avg_return_pct")), allowMissingColumns=True)
    row = both.agg(*[F.max(c).alias(c) for c in both.columns])
    g, r = F.col("green_count"), F.col("red_count")
    return row.select(
        "green_count",
        "red_count",
        share(g, r).alias("green_pct"),
        share(r, g).alias("red_pct"),
        "avg_close",
        "avg_volume",
        "avg_return_pct",
    )


def approx_distinct_tickers_by_month(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickers per ``yyyy-MM`` of the date (HyperLogLog++)."""
    return (
        bars.where(F.col("date").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.approx_count_distinct("ticker", rsd).alias("tickers"))
    )


def format_report(averages: DataFrame) -> DataFrame:
    """Export text: rupee price with two decimals, volume with thousands separators.

    ``format_number`` rounds half to even on the double's exact value.
    """
    return averages.select(
        "ticker",
        F.concat(F.lit("₹"), F.call_function("format_number", F.col("avg_price"), F.lit("0.00"))).alias("avg_price_text"),
        F.format_number("avg_volume", 0).alias("avg_volume_text"),
    )


def format_returns(report: DataFrame, value: str = "avg_return_pct") -> DataFrame:
    """Export text for a return report: two-decimal percentage and a gain / loss flag."""
    from barlytics.functions.labels import gain_loss, percent_text

    return report.withColumn(f"{value}_text", percent_text(value)).withColumn("direction", gain_loss(value))
