"""Risk and performance over time, from usable bars (one row per ticker and date).

A ticker's bars are bounded by the trading calendar, so windows per ticker stay small.
Measures built on positive closes pass over closes that are NULL, 0 or negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.operators.returns import by_ticker, pct_change, to_date
from barlytics.operators.sectors import with_sectors


def rolling_volatility(returns: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of each ticker's latest ``n`` daily returns; NULL before it has ``n``.

    The window runs over the count of returns so far, so bars without a return do not
    use up places.
    """
    counted = returns.select("ticker", "date", "daily_return", F.count("daily_return").over(to_date()).alias("_k"))
    latest = Window.partitionBy("ticker").orderBy("_k").rangeBetween(1 - n, 0)
    return counted.select(
        "ticker",
        "date",
        F.when(F.col("_k") >= n, F.stddev_samp("daily_return").over(latest)).alias(f"volatility_{n}"),
    )


def drawdown(usable: DataFrame) -> DataFrame:
    """Largest fall of the close from a peak to a later trough, in percent of the peak.

    Of equal falls the earliest trough counts, then the latest peak.  A close that never
    falls gives 0 and no dates; a ticker without a positive close gives NULLs.
    """
    close = F.when(F.col("close") > 0, F.col("close"))
    peaks = usable.select(
        "ticker", "date", close.alias("close"), F.max(F.when(close.isNotNull(), F.struct(close.alias("c"), "date"))).over(to_date()).alias("peak")
    )
    size = (F.col("peak.c") - F.col("close")) / F.col("peak.c") * 100.0
    fall = F.struct((-F.round(size, 9)).alias("rank"), F.col("date").alias("trough"), F.col("peak.date").alias("peak"), size.alias("size"))
    worst = peaks.groupBy("ticker").agg(F.min(F.when(F.col("close") < F.col("peak.c"), fall)).alias("f"), F.count("close").alias("n"))
    return worst.select(
        "ticker",
        F.coalesce("f.size", F.when(F.col("n") > 0, F.lit(0.0))).alias("drawdown_pct"),
        F.col("f.peak").alias("peak_date"),
        F.col("f.trough").alias("trough_date"),
    )


def trailing_returns(usable: DataFrame, months: tuple[int, ...] = (1, 3, 6, 12)) -> DataFrame:
    """Return over the last calendar months before each ticker's own latest bar; NULL without a bar that early."""
    priced = usable.where("close > 0").withColumn("day", F.to_date("date"))
    dated = priced.withColumn("as_of", F.max("day").over(Window.partitionBy("ticker")))
    bases = [
        F.max_by("close", F.when(F.col("day") <= F.add_months("as_of", -n), F.col("date"))).alias(f"_base_{n}") for n in months
    ]
    ends = dated.groupBy("ticker", "as_of").agg(F.max_by("close", "date").alias("_last"), *bases)
    return ends.select(
        "ticker", "as_of", *[(pct_change(F.col("_last"), F.col(f"_base_{n}")) * 100.0).alias(f"return_{n}m_pct") for n in months]
    )


def positive_returns(usable: DataFrame) -> DataFrame:
    """``ticker, day, daily_return`` on closes where only positive ones count and fill later gaps."""
    filled = usable.select(
        "ticker", "date", F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(to_date()).alias("close")
    )
    moved = filled.withColumn("daily_return", pct_change(F.col("close"), F.lag("close").over(by_ticker())))
    return moved.where("daily_return is not null").select("ticker", F.to_date("date").alias("day"), "daily_return")


def market_beta(usable: DataFrame) -> DataFrame:
    """Covariance of each ticker's daily returns with the market's, over the market's variance.

    The market return of a day is the mean over all tickers.  ``UNKNOWN`` gathers records
    without a ticker and is left out.
    """
    returns = positive_returns(usable.where("ticker != 'UNKNOWN'"))
    market = returns.groupBy("day").agg(F.avg("daily_return").alias("market"))
    sums = returns.join(market, "day").groupBy("ticker").agg(
        F.count("*").alias("days"),
        F.covar_pop("daily_return", "market").alias("_covariance"),
        F.var_pop("market").alias("_variance"),
        (F.max("market") > F.min("market")).alias("_moves"),
    )
    return sums.select("ticker", "days", F.when(F.col("_moves"), F.col("_covariance") / F.col("_variance")).alias("beta"))


def sector_index(usable: DataFrame, sectors: DataFrame) -> DataFrame:
    """Index per sector from 100, compounded from the mean daily return of its tickers.

    Every matching sheet row counts, so a repeated row weighs double.
    """
    joined = with_sectors(positive_returns(usable), sectors).where("sector is not null")
    daily = joined.groupBy("sector", "day").agg(F.count("*").alias("members"), F.avg("daily_return").alias("day_return"))
    so_far = Window.partitionBy("sector").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("index_level", 100.0 * F.exp(F.sum(F.log1p("day_return")).over(so_far)))


def weekly_bars(usable: DataFrame) -> DataFrame:
    """Bars per ticker and week from Monday; NULL values are passed over, prices are taken as stored."""
    return usable.groupBy("ticker", F.to_date(F.date_trunc("week", "date")).alias("week_start")).agg(
        F.count("*").alias("bars"),
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
        F.sum("volume").alias("volume"),
    )
