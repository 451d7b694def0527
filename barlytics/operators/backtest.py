"""How simple rules for picking stocks would have done, from usable bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.config import stored
from barlytics.functions.labels import month_of, month_start
from barlytics.operators.ranking import top_k_per_group
from barlytics.operators.returns import pct_change


def monthly_candidates(usable: DataFrame) -> DataFrame:
    """``month, ticker, score, return``: what could be held in each month, and what it returned.

    A candidate has a bar in the month before and at least two bars before the month.  Its score is
    the return from its first close to its last one before the month; its return is that of the
    month, 0 without a bar in it.  Only positive closes count; ``UNKNOWN`` is no stock.
    """
    priced = usable.where("close > 0 AND ticker != 'UNKNOWN'")
    ends = [F.count("*").alias("bars"), F.min_by("close", "date").alias("first"), F.max_by("close", "date").alias("last")]
    months = priced.groupBy("ticker", month_of("date").alias("seen")).agg(*ends)
    in_order = Window.partitionBy("ticker").orderBy("seen")
    month = month_of(F.add_months(month_start("seen"), 1))
    moved = F.when(F.lead("seen").over(in_order) == month, pct_change(F.lead("last").over(in_order), F.col("last")))
    rows = months.select(
        month.alias("month"),
        "ticker",
        pct_change(F.col("last"), F.first("first").over(in_order)).alias("score"),
        F.coalesce(moved, F.lit(0.0)).alias("return"),
        F.sum("bars").over(in_order).alias("bars"),
    )
    latest = priced.agg(month_of(F.max("date"))).first()[0]
    return rows.where((F.col("bars") >= 2) & (F.col("month") <= F.lit(latest))).drop("bars")


def leaders_backtest(usable: DataFrame, k: int = 10) -> DataFrame:
    """Per month the mean return of the ``k`` stocks that then led the ranking, against all candidates.

    Scores are compared at 9 decimals, ties by ticker.  The levels start at 100 and compound.
    """
    candidates = stored(monthly_candidates(usable), "backtest-candidates")
    held = top_k_per_group(candidates, ["month"], [F.desc(F.round("score", 9)), F.asc("ticker")], k)
    market = candidates.groupBy("month").agg(F.count("*").alias("candidates"), F.avg("return").alias("market_return"))
    both = market.join(held.groupBy("month").agg(F.avg("return").alias("top_return")), "month")
    # One row per month, so this window is small.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = [(100.0 * F.exp(F.sum(F.log1p(f"{name}_return")).over(so_far))).alias(f"{name}_level") for name in ("top", "market")]
    return both.select("month", "candidates", "top_return", "market_return", *levels)
