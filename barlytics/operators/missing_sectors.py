"""Sectors for priced tickers that the sheet leaves without one, judged by how their prices move.

Stocks of one sector move together beyond what the whole market does.  A ticker is given the sector
whose mean daily return correlates most with its own once the market's part in both is taken out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.config import bounded_broadcast, stored
from barlytics.functions.keys import ticker_key
from barlytics.operators.correlation import sheet_sectors
from barlytics.operators.ranking import top_k_per_group
from barlytics.operators.risk import positive_returns

# Larger daily moves count as this much, so that a wrong price does not decide.
LARGEST_MOVE = 0.05
# A sector's correlation counts less the fewer days stand behind it.
DOUBTED_DAYS = 20


def missing_sectors(bars: DataFrame, usable: DataFrame, sectors: DataFrame) -> DataFrame:
    """``ticker, sector``: one row per ticker of ``bars`` whose key has no sector in the sheet.

    A ticker whose moves point nowhere, as it has too few returns, gets the sector with the most
    symbols.  ``sector`` is NULL for a ticker whose usable closes never change, or if the sheet has
    no sector at all.  ``UNKNOWN`` gathers records without a ticker and is left out.
    """
    sheet = bounded_broadcast(sheet_sectors(sectors))
    named = bars.where("ticker != 'UNKNOWN'").select("ticker").distinct().withColumn("_key", ticker_key("ticker"))
    wanted = bounded_broadcast(named.join(sheet, "_key", "left_anti").select("ticker"))

    move = F.greatest(F.least("daily_return", F.lit(LARGEST_MOVE)), F.lit(-LARGEST_MOVE))
    returns = stored(positive_returns(usable.where("ticker != 'UNKNOWN'")).select("ticker", "day", move.alias("move")), "moves")
    market = F.broadcast(returns.groupBy("day").agg(F.avg("move").alias("market")))  # one row per trading day
    owned = returns.withColumn("_key", ticker_key("ticker")).join(sheet, "_key")
    sector_days = owned.groupBy("sector", "day").agg(F.avg("move").alias("mean"))
    pairs = returns.join(wanted, "ticker", "left_semi").join(market, "day").join(sector_days, "day")
    sums = pairs.groupBy("ticker", "sector").agg(
        F.count("*").alias("days"),
        F.var_pop("move").alias("v"),
        F.var_pop("mean").alias("vs"),
        F.var_pop("market").alias("vm"),
        F.covar_pop("move", "mean").alias("c"),
        F.covar_pop("move", "market").alias("cm"),
        F.covar_pop("mean", "market").alias("csm"),
    )
    partial = F.expr("try_divide(c * vm - cm * csm, sqrt(greatest((v * vm - cm * cm) * (vs * vm - csm * csm), 0)))")
    scored = sums.select("ticker", "sector", (partial * F.col("days") / (F.col("days") + DOUBTED_DAYS)).alias("fit")).where("fit IS NOT NULL")
    best = top_k_per_group(scored, ["ticker"], [F.desc(F.round("fit", 12)), F.asc("sector")], 1).select("ticker", "sector")

    changes = usable.groupBy("ticker").agg((F.min("close") < F.max("close")).alias("moves"))
    largest = sheet.groupBy("sector").agg(F.count("*").alias("n")).agg(F.max_by("sector", F.struct("n", "sector"))).first()[0]
    return (
        wanted.join(changes.where("moves").select("ticker", "moves"), "ticker", "left")
        .join(best, "ticker", "left")
        .select("ticker", F.when(F.col("moves"), F.coalesce("sector", F.lit(largest))).alias("sector"))
    )


def completed_sheet(sectors: DataFrame, found: DataFrame) -> DataFrame:
    """The sheet with a row for every ticker that was given a sector; these have no company."""
    new = found.where("sector IS NOT NULL").select(F.lit(None).cast("string").alias("company"), "sector", F.col("ticker").alias("symbol"))
    return sectors.select("company", "sector", "symbol").unionByName(new)
