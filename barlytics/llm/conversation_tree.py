"""Prefix tree of conversations, built from the deepest turns up.

Conversations that open with the same turns share the work of reading those turns.  The tree has a
node for every distinct opening.  It is found by peeling: at the greatest depth the conversations
that end there are grouped; then every node loses its last turn, joins the conversations that end
one turn earlier, and is grouped again, until only the root is left.  Each round is one shuffle
with partial aggregation, so an opening that most conversations share costs no single task, and a
round finds its nodes and sums up their subtrees at the same time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.config import ship_by_value, stored, work_dir

# Ids of one ending are put into lists of neighbouring ids, which any number of tasks can write.
IDS_IN_LIST = 4096
# A node's row is repeated for at most this many groups of children when they look it up.
CHILD_GROUPS = 62
# Turns after which a conversation that no other one follows is taken out of the rounds.
FIRST_CUT = 16


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the turns of each conversation in order, from one row per turn.

    Turns without a number come first; turns with equal numbers are ordered by role and text.  A
    NULL role or text is empty.  Rows without ``conv_id`` are left out, as are other columns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per ending with a digest of all its ids.  Rows arrive sorted by ending, then by id."""
    schema = None
    path = first = digest = None
    members = 0
    for batch in batches:
        schema = schema or pa.schema([("path", batch.schema.field("path").type), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])
        done = []
        for row in batch.to_pylist():
            if digest is None or row["path"] != path:
                if digest is not None:
                    done.append({"path": path, "conv_id": first, "n_convs": members, "ends": digest.hexdigest()})
                path, first, members, digest = row["path"], row["first"], 0, hashlib.sha256()
            digest.update((("," if members else "") + row["ids"]).encode())
            members += row["members"]
        yield pa.RecordBatch.from_pylist(done, schema)
    if digest is not None:
        yield pa.RecordBatch.from_pylist([{"path": path, "conv_id": first, "n_convs": members, "ends": digest.hexdigest()}], schema)


def endings(conversations: DataFrame) -> DataFrame:
    """``path, conv_id, n_convs, ends``: the distinct whole conversations.

    ``path`` has a digest and the text's bytes of each turn.  ``ends`` is the SHA-256 of the ids in
    ascending order; it is fed list by list, so no task holds all ids of an ending.
    """
    step = lambda t: F.struct(
        F.unhex(F.sha2(F.concat(F.sha2(t.role, 256), F.sha2(t.text, 256)), 256)).alias("turn"),
        F.octet_length(t.text).cast("long").alias("bytes"),
    )
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform("turns", step).alias("path")
    )
    ids = F.sort_array(F.collect_list("conv_id"))
    lists = paths.groupBy("path", F.floor(F.col("conv_id") / IDS_IN_LIST).alias("list")).agg(
        F.min("conv_id").alias("first"),
        F.count("*").alias("members"),
        F.array_join(ids.cast("array<string>"), ",").alias("ids"),
    )
    path_type = paths.schema["path"].dataType.simpleString()
    return (
        lists.repartition("path")
        .sortWithinPartitions("path", "list")
        .mapInArrow(_join_lists, f"path {path_type}, conv_id long, n_convs long, ends string")
    )


def split_tails(ended: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take the turns that only one distinct conversation has off the deep ones.

    Returns the rows to peel, and the finished nodes below them.  A conversation is cut at the first
    of 16, 32, 64... turns from which on no other one follows it, so the number of rounds depends on
    how deep conversations are shared, not on how long they are.
    """
    leaf = {"n_children": 0, "n_leaves": 0, "saved": 0, "groups": 0}
    whole = ended.withColumns({name: F.lit(value).cast("long") for name, value in leaf.items()})
    peeled, tails, cut = [], [], FIRST_CUT
    while (whole.agg(F.max("depth")).first()[0] or 0) > cut:
        followers = whole.where(F.col("depth") > cut).groupBy(F.slice("path", 1, cut)).agg(
            F.count("*").alias("rows"), F.first(F.struct("*")).alias("row")
        )
        alone = stored(followers.where("rows = 1").select("row.*"), "tails")
        whole = whole.join(alone.select("conv_id"), "conv_id", "left_anti")
        repeats, longer = F.col("n_convs") - 1, F.col("depth") > cut + 1
        below = F.aggregate(F.slice("path", F.lit(cut + 2), F.size("path")), F.lit(0).cast("long"), lambda total, t: total + t.bytes)
        peeled.append(
            alone.withColumns(
                {
                    "path": F.slice("path", 1, cut + 1),
                    "depth": F.lit(cut + 1).cast("long"),
                    "ends": F.when(~longer, F.col("ends")),
                    "n_children": longer.cast("long"),
                    "n_leaves": longer.cast("long"),
                    "saved": repeats * below,
                }
            )
        )
        up = Window.partitionBy("conv_id").orderBy(F.desc("at"))
        tails.append(
            alone.select("*", F.posexplode("path").alias("at", "turn")).where(F.col("at") > cut).select(
                "conv_id",
                (F.col("at") + 1).cast("long").alias("depth"),
                F.col("conv_id").alias("parent_conv_id"),
                "n_convs",
                (F.col("at") + 1 < F.col("depth")).cast("long").alias("n_children"),
                F.lit(1).cast("long").alias("n_leaves"),
                F.sum(repeats * F.col("turn.bytes")).over(up).alias("saved"),
                F.when(F.col("at") + 1 == F.col("depth"), F.col("ends")).alias("ends"),
            )
        )
        cut *= 2
    for part in peeled:
        whole = whole.unionByName(part)
    below = None
    for part in tails:
        below = part if below is None else below.unionByName(part)
    return stored(whole, "openings"), below


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, with what its subtree holds.

    ``conversations`` has ``conv_id`` and ``turns``, an array of (role, text) without NULLs, as
    :func:`ordered_turns` returns it; conversations without turns count at the root.  Returns one
    row per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``, NULL at the root), ``n_convs`` (members: conversations that open so),
    ``n_children``, ``n_leaves`` (childless nodes of its subtree), ``saved_tokens`` (bytes of text
    that the members of the subtree's nodes need not repeat) and ``ends_sha256`` (SHA-256 of the
    ids of conversations that end here, ascending and joined by commas).  No conversations give no
    rows.
    """
    spark = conversations.sparkSession
    ended, tails = split_tails(stored(endings(conversations).withColumn("depth", F.size("path").cast("long")), "endings"))
    out, folders, nodes = work_dir(spark, "conversation-tree"), [], None
    for depth in range(ended.agg(F.max("depth")).first()[0] or 0, -1, -1):
        level = ended.where(F.col("depth") == depth).drop("depth")
        if nodes is not None:
            level = level.unionByName(
                nodes.select(
                    F.slice("path", 1, depth).alias("path"),
                    "conv_id",
                    "n_convs",
                    F.lit(None).cast("string").alias("ends"),
                    F.lit(1).cast("long").alias("n_children"),
                    "n_leaves",
                    "saved",
                    F.expr("shiftleft(1L, child_group)").alias("groups"),
                )
            )
        total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
        own = F.coalesce(F.try_element_at("path", F.lit(-1)).bytes, F.lit(0))
        grouped = level.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"), F.bit_or("groups").alias("groups"), *total)
        folders.append(f"{out}/{depth}")
        grouped = grouped.withColumns(
            {
                "depth": F.lit(depth).cast("long"),
                "n_leaves": F.greatest("n_leaves", F.lit(1)),
                "saved": F.col("saved") + (F.col("n_convs") - 1) * own,
                "child_group": F.pmod(F.xxhash64("path"), F.lit(CHILD_GROUPS)).cast("int"),
            }
        )
        grouped.write.parquet(folders[-1])
        nodes = spark.read.schema(grouped.schema).parquet(folders[-1])
    tree = spark.read.schema(nodes.schema).parquet(*folders)
    # A node with very many children is looked up by groups of them, each with a copy of its row.
    used = F.expr(f"filter(sequence(0, {CHILD_GROUPS - 1}), g -> (groups & shiftleft(1L, g)) != 0)")
    parents = tree.where("n_children > 0").select(
        F.col("path").alias("parent"), F.explode(used).alias("child_group"), F.col("conv_id").alias("parent_conv_id")
    )
    parent = F.when(F.col("depth") > 0, F.slice("path", F.lit(1), F.greatest(F.col("depth") - 1, F.lit(0)).cast("int")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    rows = tree.withColumn("parent", parent).join(parents, ["parent", "child_group"], "left").select(*columns)
    rows = rows if tails is None else rows.unionByName(tails)
    return rows.select(
        *columns[:-2], F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


ship_by_value(__name__)
