"""Reports over a folder of input tables, one function per report.

Each function takes a ``SparkSession`` and the folder holding ``price_bars``,
``sector_map``, ``snapshot_files`` and ``bar_files`` as Parquet, and returns a
DataFrame.  Apart from size checks, checkpoints and the jobs that write, nothing runs
until the caller acts on the result, so Catalyst sees the whole plan: it prunes each scan to the columns used and shares the
usable-bars aggregation between branches of the same query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.config import work_dir
from barlytics.functions.labels import month_of
from barlytics.operators import backtest as B
from barlytics.operators import correlation as C
from barlytics.operators import market as M
from barlytics.operators import missing_sectors as N
from barlytics.operators import quality as Q
from barlytics.operators import returns as R
from barlytics.operators import risk as K
from barlytics.operators import sectors as S
from barlytics.sources import tables as T


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return Q.usable_bars(T.price_bars(spark, folder))


def _returns(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_returns(_usable(spark, folder))


def _cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return R.cumulative_return(_usable(spark, folder))


def _volatility(spark: SparkSession, folder: str) -> DataFrame:
    return R.volatility(_returns(spark, folder))


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return R.month_end_returns(_returns(spark, folder))


def _sector_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return S.sector_ticker_returns(_cumulative(spark, folder), T.sector_map(spark, folder))


# -- bars and their hygiene ---------------------------------------------------


def close_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker, date and close of every bar row."""
    return R.close_prices(T.price_bars(spark, folder))


def min_history_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bar rows of tickers with at least two rows."""
    return R.with_min_history(T.price_bars(spark, folder), 2)


def quarantine_bad_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined bars to a fresh folder; return the quarantined ones, read back."""
    path = work_dir(spark, "checked-bars")
    Q.write_checked_bars(T.price_bars(spark, folder), path)
    return Q.read_quarantine(spark, path)


def duplicate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """(ticker, date) groups with more than one row, and how many differ."""
    return Q.duplicate_bars(T.price_bars(spark, folder))


def ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's trading span and the market days it misses."""
    return Q.ticker_coverage(T.price_bars(spark, folder))


# -- returns ---------------------------------------------------------------------


def forward_fill_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Usable bars with the last known close carried over NULL closes."""
    return R.forward_fill_closes(_usable(spark, folder)).select("ticker", "date", "close", "close_filled")


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable bar's return against the ticker's previous bar."""
    return _returns(spark, folder).select("ticker", "date", "close", "daily_return")


def volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of each ticker's daily returns."""
    return _volatility(spark, folder)


def cumulative_return(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last close return of each ticker, in percent."""
    return _cumulative(spark, folder)


def rank_by_return(spark: SparkSession, folder: str) -> DataFrame:
    """All tickers ranked by cumulative return."""
    return R.rank_by_return(_cumulative(spark, folder)).select("ticker", "return_pct", "rank")


def most_volatile(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most volatile tickers."""
    return R.most_volatile(_volatility(spark, folder), 10)


def cumulative_return_series(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of daily returns of the five best tickers."""
    usable = _usable(spark, folder)
    return R.cumulative_return_series(R.daily_returns(usable), R.cumulative_return(usable), 5)


def calendar_month_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-month return per ticker and month."""
    return R.calendar_month_returns(_usable(spark, folder))


def growth_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """How steadily each ticker grew or fell month by month."""
    return R.growth_consistency(R.calendar_month_returns(_usable(spark, folder)))


def calendar_year_returns(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last close return per ticker and calendar year."""
    return R.calendar_year_returns(_usable(spark, folder)).select("ticker", "year", "return_pct")


def approx_return_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th/50th/95th percentiles of daily returns per ticker."""
    return R.approx_return_percentiles(_returns(spark, folder))


def month_end_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Last daily return of each ticker's month, in percent."""
    return _monthly(spark, folder)


# -- sectors ---------------------------------------------------------------------


def normalize_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Sector sheet rows with their ticker join key."""
    return S.normalize_symbols(T.sector_map(spark, folder))


def attach_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative returns with company and sector attached (left join)."""
    return S.attach_sector(_cumulative(spark, folder), T.sector_map(spark, folder))


def sector_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cumulative return per sector."""
    return S.sector_returns(_cumulative(spark, folder), T.sector_map(spark, folder))


def sector_ticker_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cumulative return per sector and ticker key."""
    return _sector_ticker(spark, folder)


def sector_breakdown(spark: SparkSession, folder: str, sector: str = "BANKING") -> DataFrame:
    """Ranked ticker returns of one sector."""
    return S.sector_breakdown(_sector_ticker(spark, folder), sector)


def sector_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sectors present in the sector-ticker report."""
    return S.sector_list(_sector_ticker(spark, folder))


def top_gainers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest sector-ticker returns."""
    return S.top_gainers(_sector_ticker(spark, folder), 10)


def top_losers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten lowest sector-ticker returns."""
    return S.top_losers(_sector_ticker(spark, folder), 10)


def sector_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Mean volatility per sector."""
    return S.sector_volatility(_volatility(spark, folder), T.sector_map(spark, folder))


def sector_month_end_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Mean month-end return per sector and month."""
    return S.sector_month_end_returns(_monthly(spark, folder), T.sector_map(spark, folder))


def unmapped_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Priced tickers that no sheet symbol matches."""
    return S.unmapped_tickers(T.price_bars(spark, folder), T.sector_map(spark, folder))


def unpriced_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows that match no priced ticker."""
    return S.unpriced_symbols(T.sector_map(spark, folder), T.price_bars(spark, folder))


def conflicting_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol keys listed under more than one sector."""
    return S.conflicting_symbols(T.sector_map(spark, folder))


def risk_return_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticker return, volatility, averages and sectors."""
    bars = T.price_bars(spark, folder)
    usable = Q.usable_bars(bars)
    stats = R.return_and_volatility(R.daily_returns(usable))
    return S.risk_return_profile(M.ticker_averages(bars), stats, T.sector_map(spark, folder))


# -- market ----------------------------------------------------------------------


def latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's rows on its latest date."""
    return M.latest_bars(T.price_bars(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Green and red counts of the latest bars."""
    return M.market_breadth(T.price_bars(spark, folder))


def ticker_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close and volume per ticker, ordered by ticker."""
    return M.ticker_averages(T.price_bars(spark, folder)).orderBy("ticker")


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row market summary."""
    bars = T.price_bars(spark, folder)
    return M.market_summary(bars, R.cumulative_return(Q.usable_bars(bars)))


def daily_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Green and red counts per trading day."""
    return M.daily_breadth(_usable(spark, folder))


def approx_distinct_tickers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct tickers per month."""
    return M.approx_distinct_tickers_by_month(T.price_bars(spark, folder))


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker averages formatted for export."""
    return M.format_report(M.ticker_averages(T.price_bars(spark, folder)))


# -- movers ----------------------------------------------------------------------



# -- correlation -----------------------------------------------------------------


def align_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticker's close on every calendar date."""
    return C.align_closes(_usable(spark, folder))


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of aligned daily returns for every ordered ticker pair."""
    return C.return_correlation(_usable(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return correlations as a ticker-by-ticker matrix."""
    path = work_dir(spark, "correlation-pairs")
    C.return_correlation(_usable(spark, folder)).write.parquet(path)
    return C.correlation_matrix(spark.read.parquet(path))


def correlation_long(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation matrix turned back into long pairs."""
    return C.correlation_long(C.correlation_rows(C.return_correlation(_usable(spark, folder))))


def price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of closing prices on shared dates for every ordered pair."""
    return C.price_correlation(_usable(spark, folder))


def top_correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's five most correlated peers."""
    return C.top_correlated_peers(C.return_correlation(_usable(spark, folder), best=5), 5)


def sector_pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return correlations of ticker pairs sharing a sector."""
    return C.sector_pair_correlation(_usable(spark, folder), T.sector_map(spark, folder))


def sector_avg_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean correlation between distinct tickers of each sector."""
    return C.sector_avg_correlation(sector_pair_correlation(spark, folder))


def sector_correlation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each sector's tickers in clusters of mutually correlated returns, for diversification views."""
    return C.sector_correlation_clusters(_usable(spark, folder), T.sector_map(spark, folder))


# -- risk and performance over time -------------------------------------------


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility of each ticker's last 20 daily returns, on every date."""
    return K.rolling_volatility(_returns(spark, folder))


def drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's largest fall from a peak and the dates it spans."""
    return K.drawdown(_usable(spark, folder))


def trailing_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's return over its last 1, 3, 6 and 12 months."""
    return K.trailing_returns(_usable(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each ticker moves with the market."""
    return K.market_beta(_usable(spark, folder))


def sector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily index level of each sector."""
    return K.sector_index(_usable(spark, folder), T.sector_map(spark, folder))


def weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly bars of each ticker."""
    return K.weekly_bars(_usable(spark, folder))


def top_ten_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, the ten stocks that led the return ranking against the whole market."""
    return B.leaders_backtest(_usable(spark, folder), 10)


def fill_missing_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Give priced tickers without a sector one; write the completed sheet to a fresh folder."""
    bars, sheet, out = T.price_bars(spark, folder), T.sector_map(spark, folder), work_dir(spark, "sectors")
    N.missing_sectors(bars, Q.usable_bars(bars), sheet).write.parquet(f"{out}/found")
    found = spark.read.parquet(f"{out}/found")
    N.completed_sheet(sheet, found).write.parquet(f"{out}/sheet")
    return found
