"""Helpers shared by the text operators: numbered rows and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.config import bounded_broadcast, stored

# Bitmaps of 4 KB, each for 32,768 rows, that are broadcast at most.
MOST_BITMAPS = 25_000


def numbered(docs: DataFrame, name: str = "numbered") -> DataFrame:
    """``row, doc``: the rows of ``docs`` as structs, each with a number of its own.

    The numbers are stored with the rows, so a decision about one row reaches that row
    even where ids repeat or are missing.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def keep_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents of :func:`numbered` rows whose ``row`` is in ``chosen``.

    The choice is sent to the documents as bitmaps, one bit a row, so whole documents need no
    shuffle.
    """
    bucket, bit = F.bitmap_bucket_number("row"), F.bitmap_bit_position("row")
    marks = chosen.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    marked = rows.withColumn("bucket", bucket).join(bounded_broadcast(marks, MOST_BITMAPS), "bucket")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select("doc.*")


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has two bigint columns.  Returns ``node, component`` for every node
    that has an edge to another node.  Each round links neighbours to the
    smallest node they share (first all larger neighbours, then all smaller ones),
    which shortens paths by about half, until the edges form stars.  Minima are
    partial aggregates, so a node with very many edges costs no single task, and
    every round is stored, so nothing is recomputed.
    """
    a, b = edges.columns
    links = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        name,
    )
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = mark
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        linked = larger.join(smallest, "u")
        links = stored(
            linked.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
            .select("e.u", F.col("e.m").alias("v"))
            .where("u != v")
            .distinct(),
            name,
        )
