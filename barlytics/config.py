"""Session-level helpers: where jobs may write, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived table may have and still be broadcast.
# Overridable per session with ``spark.conf.set(BROADCAST_ROWS_KEY, n)``.
BROADCAST_ROWS_KEY = "barlytics.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and their own outputs under it, so that a
    lost executor never loses data that only lived on its local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints go to ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/barlytics/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_rows_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Compute ``df`` once, and hint it for broadcast if it turns out to be small.

    The table is checkpointed, so counting it and joining it read the stored rows
    instead of computing them twice.  Above the bound the stored table is
    returned unhinted, and the planner falls back to a shuffle join (with
    adaptive execution still free to broadcast it from runtime statistics).
    """
    limit = broadcast_rows_limit(df.sparkSession) if max_rows is None else max_rows
    small = checkpointed(df)
    return F.broadcast(small) if small.count() <= limit else small


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    For large tables that several later steps read: each of them reads only the
    columns it needs, and a lost executor costs a re-read of files.  ``options`` go to the writer.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job wrote in this same run and nobody reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to Python workers.

    Executors then need no installed copy of this package to run the pandas
    functions a module hands to ``applyInPandas`` or ``mapInPandas``.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
