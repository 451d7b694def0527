"""Bar hygiene: which rows are usable, which break sanity rules, where the gaps are.

Feeds repeat lines, send corrected rows for a day already delivered, and leave
fields empty.  Order-dependent metrics need one trustworthy bar per
(ticker, date), so they all start from :func:`usable_bars`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.config import bounded_broadcast
from barlytics.functions.labels import month_of
from barlytics.schemas import BAR_COLUMNS, BAR_SCHEMA

PRICE_COLUMNS = ["open", "close", "high", "low", "volume"]


def usable_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, date) that the feed delivered consistently.

    Rows with a NULL date are dropped; exact repeats of a row count once; a
    (ticker, date) delivered with two or more different rows is dropped whole,
    since there is no way to tell which one is right.  Tickers compare exactly.

    The stored ``month`` is compared but not returned: metrics derive the month
    from the date.
    """
    dated = bars.where(F.col("date").isNotNull())
    return agreeing_rows(dated, ["ticker", "date"], [F.xxhash64("month")]).where("agree").drop("agree")


def agreeing_rows(bars: DataFrame, keys: list[str], also: list[Column] | None = None) -> DataFrame:
    """One row per ``keys`` with the price columns and ``agree``: whether all its rows hold the same values.

    NULL equals NULL.  ``also`` names further fixed-width values that must agree.
    Rows agree when every column's smallest and largest value are equal, so one
    hash aggregation settles it.  Its partial results combine before the shuffle:
    a key or ticker with a large share of all rows (such as ``UNKNOWN``) sends at
    most one row per task and key.
    """
    missing = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(PRICE_COLUMNS)), F.lit(0))
    marks = {f"_mark_{i}": c for i, c in enumerate([missing, *(also or [])])}
    rows = bars.select(*keys, *PRICE_COLUMNS, *[c.alias(name) for name, c in marks.items()])
    compared = [*PRICE_COLUMNS, *marks]
    ends = rows.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in compared], *[F.max(c).alias(f"_max_{c}") for c in compared]
    )
    agree = F.lit(True)
    for c in compared:
        agree = agree & F.col(c).eqNullSafe(F.col(f"_max_{c}"))
    return ends.select(*keys, *PRICE_COLUMNS, agree.alias("agree"))


def violation(bars_month: Column | None = None) -> Column:
    """The first sanity rule a bar breaks, or NULL for a clean bar.

    Rules, in order: ``null_date``, ``null_close``, ``bad_close`` (close <= 0),
    ``high_below_low`` (both present and high < low), ``month_mismatch``
    (month NULL or not the ``yyyy-MM`` of the date).
    """
    date, close, high, low = F.col("date"), F.col("close"), F.col("high"), F.col("low")
    month = F.col("month") if bars_month is None else bars_month
    return (
        F.when(date.isNull(), F.lit("null_date"))
        .when(close.isNull(), F.lit("null_close"))
        .when(close <= 0, F.lit("bad_close"))
        .when(high.isNotNull() & low.isNotNull() & (high < low), F.lit("high_below_low"))
        .when(month.isNull() | (month != month_of(date)), F.lit("month_mismatch"))
    )


def with_violation(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_COLUMNS, violation().alias("reason"))


def quarantine_bad_bars(bars: DataFrame) -> DataFrame:
    """Rows that break a sanity rule, each with the first rule it breaks."""
    return with_violation(bars).where(F.col("reason").isNotNull())


def clean_bars(bars: DataFrame) -> DataFrame:
    """Rows that break no sanity rule; with the quarantine they hold every row once."""
    return with_violation(bars).where(F.col("reason").isNull()).select(*BAR_COLUMNS)


def write_checked_bars(bars: DataFrame, path: str) -> None:
    """Write every bar once, split into ``status=clean`` and ``status=quarantined``.

    One scan and one write: the rule is evaluated per row and the partition
    column routes the row.  Quarantined rows keep their ``reason``; it is NULL
    for clean rows.
    """
    checked = with_violation(bars).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )
    checked.write.mode("overwrite").partitionBy("status").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined bars that :func:`write_checked_bars` wrote to ``path``, with their reasons."""
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in BAR_SCHEMA.fields]
    checked = spark.read.schema(", ".join([*fields, "reason string", "status string"])).parquet(path)
    return checked.where(F.col("status") == "quarantined").drop("status")


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Every (ticker, date) with more than one row, and how many of its rows differ.

    ``distinct_rows`` = 1 means pure repeats; more means conflicting values.
    NULL compares equal to NULL.
    """
    per_version = bars.where(F.col("date").isNotNull()).groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("ticker", "date")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def ticker_coverage(bars: DataFrame) -> DataFrame:
    """Per ticker: first and last trading day, days traded, market days missed in between.

    Market days are the calendar days on which any ticker has a row.  The
    calendar is numbered once (it holds one row per trading day, so it stays
    small however many tickers there are) and joined back on both ends of each
    ticker's span, so the missing count is index arithmetic, not a range join.
    """
    days = bars.where(F.col("date").isNotNull()).select("ticker", F.to_date("date").alias("day"))
    per_day = days.distinct()
    spans = per_day.groupBy("ticker").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days")
    )
    calendar = per_day.select("day").distinct()
    numbered = bounded_broadcast(
        calendar.select("day", F.row_number().over(_calendar_order()).alias("idx"))
    )
    first = numbered.select(F.col("day").alias("first_day"), F.col("idx").alias("first_idx"))
    last = numbered.select(F.col("day").alias("last_day"), F.col("idx").alias("last_idx"))
    return (
        spans.join(first, "first_day")
        .join(last, "last_day")
        .select(
            "ticker",
            "first_day",
            "last_day",
            "days",
            (F.col("last_idx") - F.col("first_idx") + 1 - F.col("days")).cast("bigint").alias("missing_days"),
        )
    )


def _calendar_order():
    # The calendar has one row per trading day, so a single ordered partition is bounded.
    return Window.orderBy("day")
