"""Incremental dashboard views over a stream of arriving bar rows.

Bars arrive as files (Parquet with the eight bar columns) in a landing
folder; each query keeps its progress in a checkpoint folder and resumes from
it after a stop, neither losing nor repeating a file.

* :func:`run_ticker_averages` - Spark's streaming aggregation keeps per-ticker
  sums and counts in the state store (partial aggregation in every task).
* :func:`run_latest_bars` - one stateful operator holds each ticker's rows on
  its latest date; older rows are dropped, so its state does not grow with the
  history, and a ticker's rows and date always change together.
* :func:`run_bar_quarantine` - stateless: every row is routed to
  ``status=clean`` or ``status=quarantined`` by a Parquet file sink, which is
  exactly-once through its own commit log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barlytics.config import ship_by_value
from barlytics.operators import market as M
from barlytics.operators import quality as Q
from barlytics.schemas import BAR_COLUMNS, BAR_SCHEMA
from barlytics.streaming.updates import read_updates, update_writer


def read_bar_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Bar rows from Parquet files as they land, oldest file first.

    A batch takes up to ``files_per_trigger`` files, by default four for each core: a backlog keeps
    all of them busy, and the state, whose every partition is saved once a batch, is saved seldom.
    """
    files_per_trigger = files_per_trigger or 4 * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(BAR_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def _run(writer, available_now: bool):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# -- per-ticker averages --------------------------------------------------------------


def ticker_average_state(bars: DataFrame) -> DataFrame:
    """Streaming per-ticker sums and counts of close and volume."""
    return bars.groupBy("ticker").agg(
        F.sum("close").alias("close_sum"),
        F.count("close").alias("close_n"),
        F.sum("volume").alias("volume_sum"),
        F.count("volume").alias("volume_n"),
    )


AVERAGE_STATE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("close_sum", T.DoubleType()),
        T.StructField("close_n", T.LongType()),
        T.StructField("volume_sum", T.LongType()),
        T.StructField("volume_n", T.LongType()),
    ]
)


def run_ticker_averages(bars: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep per-ticker sums and counts current; each batch writes the tickers that changed (see ``updates``)."""
    writer = (
        ticker_average_state(bars)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(update_writer(out, "ticker"))
    )
    return _run(writer, available_now)


def read_ticker_averages(spark: SparkSession, out: str) -> DataFrame:
    """The current per-ticker averages, from the sums written by :func:`run_ticker_averages`."""
    return read_updates(spark, out, "ticker", AVERAGE_STATE).select(
        "ticker",
        F.try_divide(F.col("close_sum"), F.col("close_n")).alias("avg_price"),
        F.try_divide(F.col("volume_sum").cast("double"), F.col("volume_n")).alias("avg_volume"),
    )


# -- latest bars and breadth ------------------------------------------------------------

_ROWS = T.StructType([T.StructField(c, T.StringType()) for c in ("ticker", "day", "bar")])
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _newest_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows older than their ticker's latest in the same batch, before anything is packed or shuffled."""
    for rows in batches:
        keys = pd.DataFrame({"ticker": rows["ticker"].to_pandas(), "date": rows["date"].cast(pa.int64()).to_numpy()})
        yield rows.filter(pa.array(keys["date"] == keys.groupby("ticker")["date"].transform("max")))


def _keep_newest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge arriving rows into the ticker's latest ones; return them all if they changed."""
    day, bars = state.get if state.exists else ("", [])
    bars, changed = list(bars), False
    for rows in batches:
        newest = rows["day"].max()
        if newest < day:
            continue
        if newest > day:
            day, bars = newest, []
        bars += rows.loc[rows["day"] == newest, "bar"].tolist()
        changed = True
    if changed:
        state.update((day, bars))
        yield pd.DataFrame({"ticker": key[0], "day": day, "bar": bars})


def run_latest_bars(bars: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep each ticker's rows on its latest date current as rows arrive.

    A row older than its ticker's latest date changes nothing, another row on that date joins the
    set, a newer one replaces it; rows without a ticker or date are ignored.  One query does it all: every
    task first drops rows that its own newer ones replace, so a ticker with very many rows sends
    few of them on.  Tickers that changed are written batch by batch (see ``updates``).
    """
    known = bars.select(*BAR_COLUMNS).where("ticker is not null and date is not null")
    packed = known.mapInArrow(_newest_of_batches, known.schema).select(
        "ticker",
        F.date_format("date", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("day"),
        F.to_json(F.struct(*BAR_COLUMNS), _JSON).alias("bar"),
    )
    latest = (
        packed.groupBy("ticker")
        .applyInPandasWithState(_keep_newest, _ROWS, "day string, bars array<string>", "update", GroupStateTimeout.NoTimeout)
    )
    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _run(writer.foreachBatch(update_writer(out, "ticker")), available_now)


def read_latest_bars(spark: SparkSession, out: str) -> DataFrame:
    """Rows of each ticker on its latest date, as written by :func:`run_latest_bars`."""
    rows = read_updates(spark, out, "ticker", _ROWS)
    return rows.select(F.from_json("bar", BAR_SCHEMA, _JSON).alias("bar")).select("bar.*").select(*BAR_COLUMNS)


def read_market_breadth(spark: SparkSession, out: str) -> DataFrame:
    """Green and red counts over the latest bars written by :func:`run_latest_bars`."""
    return M.breadth(read_latest_bars(spark, out))


# -- quarantine ------------------------------------------------------------------------


def run_bar_quarantine(bars: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Route arriving rows to ``status=clean`` or ``status=quarantined`` (with reason) under ``out``."""
    checked = Q.with_violation(bars).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )
    writer = (
        checked.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("status")
        .outputMode("append")
    )
    return _run(writer, available_now)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined rows written by :func:`run_bar_quarantine` (committed files only)."""
    return spark.read.parquet(out).where(F.col("status") == "quarantined").select(*BAR_COLUMNS, "reason")


def read_clean(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("status") == "clean").select(*BAR_COLUMNS)


ship_by_value(__name__)
