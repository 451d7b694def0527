"""Per-ticker return metrics over usable bars.

Every function here takes usable bars (see
:func:`barlytics.operators.quality.usable_bars`): one row per (ticker, date).
A ticker's history is bounded by the trading calendar, so windows partitioned
by ticker hold at most one row per trading day, whatever the table size.

Conventions:

* A daily return compares with the previous *row*, however many days back.
* A NULL close is carried forward from the last known close first, so a
  missing close gives a 0 return rather than a gap.
* Division by a zero close gives NULL, never an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.config import bounded_broadcast
from barlytics.functions.labels import month_of
from barlytics.operators.ranking import global_rank, top_k

def by_ticker():
    """Each ticker's bars in date order."""
    return Window.partitionBy("ticker").orderBy("date")


def to_date():
    """A ticker's bars up to and including the current one."""
    return by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_ticker():
    return by_ticker().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def pct_change(value: Column, base: Column) -> Column:
    """``value / base - 1``; NULL when either is NULL or ``base`` is 0."""
    return F.try_divide(value, base) - F.lit(1.0)


def close_prices(bars: DataFrame) -> DataFrame:
    """The close-price series: ticker, date and close of every row."""
    return bars.select("ticker", "date", "close")


def with_min_history(bars: DataFrame, n: int = 2) -> DataFrame:
    """Rows of tickers with at least ``n`` rows (NULL dates and closes count).

    The row count per ticker is a partial aggregation (a few rows per task per
    ticker).  The qualifying tickers are broadcast when their count is checked
    small, so the bars are filtered where they lie; a very large ticker is never
    moved into one task as it would be by a window partitioned by ticker.
    """
    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= n)
    return bars.join(bounded_broadcast(counts.select("ticker")), "ticker", "left_semi")


def forward_fill_closes(usable: DataFrame, column: str = "close") -> DataFrame:
    """Usable bars with ``<column>_filled``: the value, or the ticker's last earlier non-NULL one."""
    return usable.withColumn(f"{column}_filled", F.last(column, ignorenulls=True).over(to_date()))


def daily_returns(usable: DataFrame, fill: bool = True) -> DataFrame:
    """Usable bars with ``daily_return`` against the ticker's previous bar.

    With ``fill`` (the default) NULL closes are carried forward first; without
    it a NULL close gives NULL returns on both sides.
    """
    filled = forward_fill_closes(usable) if fill else usable.withColumn("close_filled", F.col("close"))
    return filled.withColumn(
        "daily_return", pct_change(F.col("close_filled"), F.lag("close_filled").over(by_ticker()))
    )


def volatility(returns: DataFrame) -> DataFrame:
    """Sample standard deviation (n - 1) of each ticker's daily returns; NULL below two."""
    return returns.groupBy("ticker").agg(F.stddev_samp("daily_return").alias("volatility"))


def first_last_return(usable: DataFrame, *keys: Column | str) -> DataFrame:
    """Percentage change from the first to the last stored close per ``keys``.

    Only groups with two or more bars get a row.  The closes are taken as
    stored, without filling, so a NULL at either end gives NULL.
    """
    return (
        usable.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_bars"),
            F.min_by("close", "date").alias("_first"),
            F.max_by("close", "date").alias("_last"),
        )
        .where(F.col("_bars") >= 2)
        .withColumn("return_pct", F.try_divide(F.col("_last") - F.col("_first"), F.col("_first")) * 100.0)
        .drop("_bars", "_first", "_last")
    )


def cumulative_return(usable: DataFrame) -> DataFrame:
    """(last close - first close) / first close * 100 per ticker over all history."""
    return first_last_return(usable, "ticker")


def return_and_volatility(returns: DataFrame) -> DataFrame:
    """Cumulative return and volatility per ticker in one aggregation over daily returns.

    Equal to :func:`cumulative_return` (NULL below two bars) and
    :func:`volatility`, but the grouping reuses the ticker partitioning of the
    returns window, so both come from a single pass.
    """
    stats = returns.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_bars"),
        F.min_by("close", "date").alias("_first"),
        F.max_by("close", "date").alias("_last"),
        F.stddev_samp("daily_return").alias("volatility"),
    )
    pct = F.try_divide(F.col("_last") - F.col("_first"), F.col("_first")) * 100.0
    return stats.select(
        "ticker", F.when(F.col("_bars") >= 2, pct).alias("return_pct"), "volatility"
    )


def calendar_year_returns(usable: DataFrame) -> DataFrame:
    """First-to-last close return per ticker and calendar year, in percent."""
    return first_last_return(usable, "ticker", F.year("date").alias("year"))


def best_return_first() -> list[Column]:
    """Return descending, NULLs last, ties by ticker."""
    return [F.desc_nulls_last("return_pct"), F.asc("ticker")]


def rank_by_return(cumulative: DataFrame) -> DataFrame:
    """All tickers by cumulative return, best first, NULLs last, ties by ticker."""
    return global_rank(cumulative, best_return_first())


def most_volatile(vol: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most volatile tickers, NULLs last, ties by ticker."""
    return top_k(vol, [F.desc_nulls_last("volatility"), F.asc("ticker")], k)


def month_end_returns(returns: DataFrame) -> DataFrame:
    """Per (ticker, month): 100 x the daily return of the month's last bar that has one.

    The lag behind each daily return crosses month ends, so this is the last
    day's move, not the move over the month; see :func:`calendar_month_returns`.
    The grouping reuses the ticker partitioning of the returns window.
    """
    r = F.col("daily_return")
    return returns.groupBy("ticker", month_of("date").alias("month")).agg(
        (F.max_by(r, F.when(r.isNotNull(), F.col("date"))) * 100.0).alias("monthly_return")
    )


def calendar_month_returns(usable: DataFrame) -> DataFrame:
    """Whole-month return: month's last (filled) close over the previous month's.

    In a ticker's first month the base is its first non-NULL close.
    """
    filled = forward_fill_closes(usable).withColumn(
        "_first_close", F.first("close", ignorenulls=True).over(whole_ticker())
    )
    months = filled.groupBy("ticker", month_of("date").alias("month")).agg(
        F.max_by("close_filled", "date").alias("_month_close"), F.first("_first_close").alias("_first_close")
    )
    by_month = Window.partitionBy("ticker").orderBy("month")
    base = F.when(F.lag("month").over(by_month).isNull(), F.col("_first_close")).otherwise(
        F.lag("_month_close").over(by_month)
    )
    return months.select(
        "ticker", "month", (pct_change(F.col("_month_close"), base) * 100.0).alias("month_return_pct")
    )


def growth_consistency(monthly: DataFrame) -> DataFrame:
    """Per ticker, how steadily it grew or fell, from :func:`calendar_month_returns`.

    ``months`` with a return, how many were up and down, the longest runs of up
    and of down months in a row, and the worst month.  A month without a return,
    or with a return of 0, ends a run; months without bars do not.
    """
    r = F.col("month_return_pct")
    by_month = Window.partitionBy("ticker").orderBy("month")
    moves = monthly.withColumn("_move", F.when(r > 0, 1).when(r < 0, -1).otherwise(0))
    turns = moves.withColumn("_turn", (F.col("_move") != F.lag("_move", 1, 0).over(by_month)).cast("int"))
    runs = (
        turns.withColumn("_run", F.sum("_turn").over(by_month))
        .groupBy("ticker", "_run", "_move")
        .agg(F.count(F.lit(1)).alias("_n"), F.count(r).alias("_months"), F.min(r).alias("_worst"))
    )

    def over(fold, move: int) -> Column:
        return F.coalesce(fold(F.when(F.col("_move") == move, F.col("_n"))), F.lit(0)).cast("bigint")

    return runs.groupBy("ticker").agg(
        F.sum("_months").alias("months"),
        over(F.sum, 1).alias("up_months"),
        over(F.sum, -1).alias("down_months"),
        over(F.max, 1).alias("longest_up_run"),
        over(F.max, -1).alias("longest_down_run"),
        F.min("_worst").alias("worst_month_pct"),
    )


def cumulative_return_series(returns: DataFrame, cumulative: DataFrame, top: int = 5) -> DataFrame:
    """Running (not compounded) sum of daily returns for the ``top`` best tickers."""
    chosen = cumulative.where(F.col("return_pct").isNotNull()).orderBy(*best_return_first()).limit(top).select("ticker")
    # ``chosen`` holds at most ``top`` rows, so broadcasting it is bounded.
    picked = returns.join(F.broadcast(chosen), "ticker", "left_semi")
    return picked.select(
        "ticker", "date", F.sum("daily_return").over(to_date()).alias("running_return")
    )


def approx_return_percentiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each ticker's daily returns.

    ``percentile_approx`` keeps a mergeable sketch per ticker, so tasks combine
    partial sketches; with the default accuracy the rank error is below
    ``n / accuracy``.
    """
    r = F.col("daily_return")
    q = F.percentile_approx(r, [0.05, 0.5, 0.95], accuracy)
    return (
        returns.where(r.isNotNull())
        .groupBy("ticker")
        .agg(F.count(r).alias("n_returns"), q.alias("_q"))
        .select(
            "ticker",
            "n_returns",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )
