"""Continuous YAML snapshot ingest.

Snapshot files arrive in a landing folder.  Each micro-batch parses its files
once (the same parser as the batch ingest) and appends their bars and rejects
under ``batch=<id>`` folders; a batch replayed after a failure overwrites its
own folders, so restarting from the checkpoint neither loses nor repeats a
file.  A re-delivered file (same bytes under a new path) is a new file and
adds its rows again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.sources import yaml_snapshots as Y

LISTING_SCHEMA = "path string, modified timestamp, length bigint, content binary"
# The fixed schema of Spark's binaryFile source, which a stream must state.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def snapshot_file_stream(spark: SparkSession, root: str, files_per_trigger: int = 100) -> DataFrame:
    """YAML files arriving anywhere under ``root`` (``binaryFile`` stream): path, modified, length, content."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{yaml,yml}")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(root)
    )
    return files.select("path", F.col("modificationTime").alias("modified"), "length", "content")


def snapshot_listing_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Snapshot files delivered as Parquet listings (path, modified, length, content)."""
    return spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def run_snapshot_ingest(files: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Parse arriving snapshot files; append bars to ``<out>/bars`` and rejects to ``<out>/rejects``."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = Y.parse_snapshot_files(Y.yaml_files(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        Y.snapshot_bars(parsed).write.mode("overwrite").parquet(f"{out}/bars/batch={batch_id}")
        Y.yaml_rejects(parsed).write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
        parsed.unpersist()

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_ingested_bars(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/bars").drop("batch")


def read_ingested_rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rejects").drop("batch")
