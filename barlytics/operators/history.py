"""The merged bar history: one bar per ticker and day from stored and delivered rows.

Rows carry ``ticker, day, open, close, high, low, volume`` and ``delivered``, the time
their delivery was last modified, or NULL for rows already stored.  A day's latest
delivery replaces what was there before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.keys import ticker_key
from barlytics.operators.quality import PRICE_COLUMNS, agreeing_rows

DAY = ["ticker", "day"]


def history_rows(bars: DataFrame, delivered: Column) -> DataFrame:
    """Bars as history rows: spellings of a ticker merged, rows without a date left out."""
    return bars.where(F.col("date").isNotNull()).select(
        ticker_key("ticker").alias("ticker"), F.to_date("date").alias("day"), *PRICE_COLUMNS, delivered.alias("delivered")
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per ticker and day the version that counts, with ``agree``: whether its rows hold the same values.

    Rows of one delivery collapse to one before versions are compared, so a ticker
    with very many rows a day costs no task more than a row per delivery.
    """
    versions = agreeing_rows(rows, [*DAY, "delivered"])
    values = F.struct("delivered", *PRICE_COLUMNS, "agree")
    # NULL (a stored row) sorts before every delivery time.
    latest = versions.groupBy(*DAY).agg(F.max_by(values, F.struct("delivered")).alias("_v"))
    return latest.select(*DAY, "_v.*")


def merged_history(latest: DataFrame) -> DataFrame:
    """One bar per ticker and day; days whose rows disagree have none."""
    return latest.where("agree").select(*DAY, *PRICE_COLUMNS)


def conflicting_rows(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows of days that have no bar because they disagree."""
    days = latest.where("NOT agree").select(*DAY, F.col("delivered").alias("_at"))
    same = [rows[c] == days[c] for c in DAY] + [rows["delivered"].eqNullSafe(days["_at"])]
    return rows.join(days, same, "left_semi")


def changed_closes(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """``ticker, day, old_close, new_close``: stored closes that a delivery replaced by another value."""
    new = latest.where("agree AND delivered IS NOT NULL").select(*DAY, F.col("close").alias("new_close"))
    old = rows.where("delivered IS NULL").select(*DAY, F.col("close").alias("old_close"))
    return old.join(new, DAY).where(~F.col("old_close").eqNullSafe(F.col("new_close"))).distinct()


def compare_sides(rows: DataFrame) -> DataFrame:
    """Per ticker, how its stored days and its delivered days differ.

    ``stored_only_days`` and ``delivered_only_days`` are days that only one side has,
    ``common_days`` those of both, ``changed_days`` common days on which no close of the
    latest delivery equals a stored one.  Rows without a close are left out.
    """
    stored_row = F.col("delivered").isNull()
    closes = rows.where("close IS NOT NULL").groupBy(*DAY, "close").agg(F.max("delivered").alias("at"), F.bool_or(stored_row).alias("kept"))
    days = closes.groupBy(*DAY).agg(
        F.bool_or("kept").alias("kept"), F.max("at").alias("latest"), F.max(F.when(F.col("kept"), F.col("at"))).alias("equal")
    )
    kept, came = F.col("kept"), F.col("latest").isNotNull()
    same = F.coalesce(F.col("equal") == F.col("latest"), F.lit(False))
    return days.groupBy("ticker").agg(
        F.count_if(kept & ~came).alias("stored_only_days"),
        F.count_if(~kept & came).alias("delivered_only_days"),
        F.count_if(kept & came).alias("common_days"),
        F.count_if(kept & came & ~same).alias("changed_days"),
    )
