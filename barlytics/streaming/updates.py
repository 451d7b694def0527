"""Current values per key, kept as a folder of update batches that stays small.

A stream that changes a few keys at a time writes only those: batch ``n`` goes to ``batch=<n>``.  So
that reading doesn't slow down as batches pile up, every few batches one of them holds the values
of all keys instead, and readers start from the latest such batch.

A batch that is written again after a failure replaces only its own folder and is built from earlier
ones alone, so neither a crash nor a repeat loses or doubles anything.  Folders that nobody needs
any more are removed if this run wrote them; those of earlier runs are left to the folder's owner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.config import remove_own

# One batch in this many holds all keys.
WHOLE_EVERY = 20


def _current(rows: DataFrame, key: str) -> DataFrame:
    """The rows of each key's latest batch, from the latest batch on that holds all keys."""
    start = rows.where("whole").agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    recent = rows.where(F.col("batch") >= start)
    latest = recent.groupBy(key).agg(F.max("batch").alias("batch"))
    return recent.join(latest, [key, "batch"], "left_semi").drop("batch", "whole")


def _read(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    columns = [*schema.fields, T.StructField("whole", T.BooleanType()), T.StructField("batch", T.LongType())]
    return spark.read.schema(T.StructType(columns)).option("basePath", out).parquet(out)


def read_updates(spark: SparkSession, out: str, key: str, schema: T.StructType) -> DataFrame:
    """The current rows of every key in a folder filled by :func:`update_writer`."""
    return _current(_read(spark, out, schema), key)


def update_writer(out: str, key: str, whole_every: int = WHOLE_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: each batch brings all current rows of the keys that changed."""
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch
        whole = batch_id % whole_every == whole_every - 1
        if whole and batch_id:
            batch = batch.persist()
            earlier = _current(_read(spark, out, batch.schema).where(F.col("batch") < batch_id), key)
            rows = earlier.join(batch.select(key).distinct(), key, "left_anti").unionByName(batch)
        rows.withColumn("whole", F.lit(whole)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        written.append(batch_id)
        if whole:
            batch.unpersist()
            # A reader may still use the whole batch before this one and what followed it.
            for old in [b for b in written if b < batch_id - whole_every]:
                remove_own(spark, f"{out}/batch={old}")
                written.remove(old)

    return write
