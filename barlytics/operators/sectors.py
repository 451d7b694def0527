"""Sector roll-ups: joining ticker metrics to the company / sector / symbol sheet.

The sheet is keyed by :func:`barlytics.functions.keys.symbol_key` and tickers by
:func:`barlytics.functions.keys.ticker_key`.  Every matching sheet row counts:
a symbol listed twice, or under two sectors, contributes twice to the
averages, as the sheet says.  Unmatched tickers and NULL sectors drop out of
the sector reports (see :func:`unmapped_tickers` and :func:`unpriced_symbols`
for what falls through).

The sheet is a dimension table; it is broadcast after its row count is checked
against the session's broadcast bound, and joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.config import bounded_broadcast
from barlytics.functions.keys import symbol_key, ticker_key
from barlytics.operators.ranking import global_rank, top_k


def normalize_symbols(sectors: DataFrame) -> DataFrame:
    """Sheet rows with ``ticker_key`` derived from the symbol text."""
    return sectors.select("company", "sector", "symbol", symbol_key("symbol").alias("ticker_key"))


def _sheet(sectors: DataFrame, sector_required: bool = True) -> DataFrame:
    keyed = normalize_symbols(sectors).where(F.col("ticker_key").isNotNull())
    if sector_required:
        keyed = keyed.where(F.col("sector").isNotNull())
    return bounded_broadcast(keyed.select("ticker_key", "company", "sector"))


def _keyed(metric: DataFrame) -> DataFrame:
    return metric.withColumn("ticker", ticker_key("ticker"))


def attach_sector(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Left join of per-ticker returns to matching sheet rows; ``ticker`` becomes its key."""
    sheet = _sheet(sectors, sector_required=False)
    joined = _keyed(returns).join(sheet, F.col("ticker") == F.col("ticker_key"), "left")
    return joined.select("ticker", "return_pct", "company", "sector")


def with_sectors(metric: DataFrame, sectors: DataFrame) -> DataFrame:
    """Inner join of a per-ticker metric to sheet rows with a sector; ``ticker`` becomes its key."""
    sheet = _sheet(sectors).select("ticker_key", "sector")
    return _keyed(metric).join(sheet, F.col("ticker") == F.col("ticker_key")).drop("ticker_key")


def sector_returns(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Unweighted mean cumulative return per sector."""
    return with_sectors(returns, sectors).groupBy("sector").agg(F.avg("return_pct").alias("avg_return_pct"))


def sector_ticker_returns(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Mean cumulative return per (sector, ticker key)."""
    return (
        with_sectors(returns, sectors)
        .groupBy("sector", "ticker")
        .agg(F.avg("return_pct").alias("avg_return_pct"))
    )


def best_first() -> list[Column]:
    return [F.desc_nulls_last("avg_return_pct"), F.asc("ticker"), F.asc("sector")]


def worst_first() -> list[Column]:
    return [F.asc_nulls_last("avg_return_pct"), F.asc("ticker"), F.asc("sector")]


def sector_breakdown(report: DataFrame, sector: str | None = None) -> DataFrame:
    """Rows of one sector (or all) of the sector-ticker report, ranked best first."""
    rows = report if sector is None else report.where(F.col("sector") == F.lit(sector))
    return global_rank(rows.select("sector", "ticker", "avg_return_pct"), best_first())


def sector_list(report: DataFrame) -> DataFrame:
    """Distinct non-NULL sectors of a report, for selection."""
    return report.select("sector").where(F.col("sector").isNotNull()).distinct()


def top_gainers(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest returns of the sector-ticker report (no sign test)."""
    return top_k(report.select("ticker", "sector", "avg_return_pct"), best_first(), k)


def top_losers(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest returns of the sector-ticker report (no sign test)."""
    return top_k(report.select("ticker", "sector", "avg_return_pct"), worst_first(), k)


def sector_volatility(vol: DataFrame, sectors: DataFrame) -> DataFrame:
    """Mean volatility per sector and the number of joined rows."""
    return (
        with_sectors(vol, sectors)
        .groupBy("sector")
        .agg(F.avg("volatility").alias("avg_volatility"), F.count(F.lit(1)).alias("tickers"))
    )


def sector_month_end_returns(monthly: DataFrame, sectors: DataFrame) -> DataFrame:
    """Mean month-end return per (sector, month) and how many joined rows had one."""
    return (
        with_sectors(monthly, sectors)
        .groupBy("sector", "month")
        .agg(F.avg("monthly_return").alias("avg_return"), F.count("monthly_return").alias("tickers"))
    )


def ticker_keys(bars: DataFrame) -> DataFrame:
    """Distinct keys of the priced tickers (partial aggregation per task)."""
    return bars.select(ticker_key("ticker").alias("ticker_key")).distinct()


def unmapped_tickers(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Priced tickers whose key matches no sheet symbol, with their row counts."""
    per_ticker = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    sheet_keys = bounded_broadcast(normalize_symbols(sectors).select("ticker_key").distinct())
    return per_ticker.join(
        sheet_keys, ticker_key(per_ticker["ticker"]) == sheet_keys["ticker_key"], "left_anti"
    )


def unpriced_symbols(sectors: DataFrame, bars: DataFrame) -> DataFrame:
    """Sheet rows whose symbol key matches no priced ticker (or whose symbol is NULL)."""
    sheet = normalize_symbols(sectors)
    priced = ticker_keys(bars)
    return sheet.join(priced, "ticker_key", "left_anti").select("company", "sector", "symbol")


def conflicting_symbols(sectors: DataFrame) -> DataFrame:
    """Symbol keys listed under two or more sectors, which count twice in averages."""
    keyed = normalize_symbols(sectors).where(F.col("symbol").isNotNull())
    return (
        keyed.groupBy("ticker_key")
        .agg(
            F.array_sort(F.collect_set("sector")).alias("sectors"),
            F.count(F.lit(1)).alias("sheet_rows"),
        )
        .where(F.size("sectors") >= 2)
    )


def sectors_per_key(sectors: DataFrame) -> DataFrame:
    """Sorted distinct sectors of each symbol key (at most one entry per sector name)."""
    return (
        normalize_symbols(sectors)
        .where(F.col("ticker_key").isNotNull())
        .groupBy("ticker_key")
        .agg(F.array_sort(F.collect_set("sector")).alias("sectors"))
    )


def risk_return_profile(averages: DataFrame, stats: DataFrame, sectors: DataFrame) -> DataFrame:
    """One row per ticker: return, volatility, average price and volume, sectors.

    ``averages`` has one row per ticker of the bar table; ``stats`` holds
    ``return_pct`` and ``volatility`` per ticker with usable bars.
    """
    per_key = bounded_broadcast(sectors_per_key(sectors))
    profile = averages.join(stats.select("ticker", "return_pct", "volatility"), "ticker", "left")
    keyed = profile.withColumn("_key", ticker_key("ticker"))
    empty: Column = F.array().cast("array<string>")
    return keyed.join(per_key, F.col("_key") == F.col("ticker_key"), "left").select(
        "ticker",
        "return_pct",
        "volatility",
        "avg_price",
        "avg_volume",
        F.coalesce(F.col("sectors"), empty).alias("sectors"),
    )
