"""Exact deduplication by most-significant-byte radix partitioning.

Documents are split by successive bytes until every group is a singleton or its
texts have ended; texts that end together are equal, so no digest decides
anything.  Spark's shuffle splits by length and leading bytes, and by more bytes where
very many texts agree in those; the rest happens inside tasks.  Copies collapse before the shuffle, batch by batch,
so a text that makes up a third of the corpus reaches its task only once per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.config import bounded_broadcast, ship_by_value, stored

HEAD_BYTES = 16
PENDING_TEXTS = 2_000
# A length and opening that more texts than this share is split by further bytes before the shuffle.
SPLIT_TEXTS = 20_000


def equal_groups(texts: list[bytes]) -> Iterator[list[int]]:
    """Positions of equal texts, one list per distinct text.

    Splits on 16 bytes first and on four times as many at each deeper level, so
    texts of any length end after a few levels.
    """
    todo = [(list(range(len(texts))), 0, HEAD_BYTES)]
    while todo:
        members, at, width = todo.pop()
        if len(members) == 1:
            yield members
            continue
        parts: dict[bytes, list[int]] = {}
        for i in members:
            parts.setdefault(texts[i][at : at + width], []).append(i)
        for piece, part in parts.items():
            if len(piece) < width:
                yield part
            else:
                todo.append((part, at + width, width * 4))


def _top(rows: Iterable[tuple[int | None, int]]) -> tuple[int | None, int]:
    """The ``(id, row)`` that stays: the largest id, then the largest row number; a NULL id comes last."""
    return max(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its digest and its batch group; the text goes with one row of each group."""
    for k, batch in enumerate(batches):
        ids = batch.column(0).to_pylist()
        rows = batch.column(1).to_pylist()
        texts = [(t or b"").lower() for t in batch.column(2).to_pylist()]
        n = len(texts)
        group, size, text, digest = [0] * n, [None] * n, [None] * n, [b""] * n
        top_id, top_row = [None] * n, [None] * n
        for members in equal_groups(texts):
            first = members[0]
            sha = hashlib.sha256(texts[first]).hexdigest()
            for i in members:
                group[i], digest[i] = rows[first], sha
            size[first], text[first] = len(members), texts[first]
            top_id[first], top_row[first] = _top((ids[i], rows[i]) for i in members)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(rows, pa.int64()),
                pa.array(group, pa.int64()),
                pa.array(digest, pa.string()),
                pa.array(size, pa.int64()),
                pa.array(top_id, pa.int64()),
                pa.array(top_row, pa.int64()),
                pa.array(text, pa.binary()),
            ],
            ["doc_id", "row", "grp", "sha", "members", "top_id", "top_row", "body"],
        )


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join batch groups with equal texts.  Rows arrive sorted by length and leading bytes."""

    def collapse(pending: list) -> list:
        merged = []
        for members in equal_groups([p[0] for p in pending]):
            merged.append((pending[members[0]][0], [g for i in members for g in pending[i][1]]))
        return merged

    def emit(pending: list) -> pa.RecordBatch:
        out = []
        for _, groups in collapse(pending):
            keep, total = _top(g[1] for g in groups), sum(g[2] for g in groups)
            out += [(g[0], *keep, total) for g in groups]
        columns = list(zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["grp", "keep_id", "keep_row", "group_size"])

    key, pending, done = None, [], []
    limit = PENDING_TEXTS
    for batch in batches:
        for length, head, grp, top_id, top_row, members, body in zip(*(c.to_pylist() for c in batch.columns)):
            if (length, head) != key:
                done += pending
                pending, key, limit = [], (length, head), PENDING_TEXTS
                if len(done) >= PENDING_TEXTS:
                    yield emit(done)
                    done = []
            pending.append((body, [(grp, (top_id, top_row), members)]))
            if len(pending) >= limit:
                pending = collapse(pending)
                limit = max(PENDING_TEXTS, 2 * len(pending))
    if done or pending:
        yield emit(done + pending)


def split_openings(texts: DataFrame, most: int = SPLIT_TEXTS) -> DataFrame:
    """Lengthen ``head``, the opening of ``body``, until at most ``most`` rows share it and ``length``.

    Four times as many bytes count in each round, and only openings that are still too common are
    split again.  Texts that agree to their end are equal and stay together.
    """
    width = HEAD_BYTES
    while True:
        common = texts.where(F.col("length") > width).groupBy("length", "head").agg(F.count("*").alias("rows")).where(F.col("rows") > most)
        common = bounded_broadcast(common.select("length", "head", F.lit(True).alias("split")))
        if common.isEmpty():
            return texts
        width *= 4
        longer = F.when(F.col("split"), F.substring("body", 1, width)).otherwise(F.col("head"))
        texts = texts.join(common, ["length", "head"], "left").withColumn("head", longer).drop("split")


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; the largest id of equal
    texts stays.  A NULL text counts as empty.  A NULL id is never chosen while the
    group has another; if it has none, ``keep_id`` is NULL.  Exactly one row of a group
    is ``kept``, also where rows repeat an id or have none.  ``row_col`` names a column
    of distinct numbers, which then comes back as ``row``.  Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.col(row_col).cast("long") if row_col else F.monotonically_increasing_id()).alias("_row"),
        F.col(text_col).cast("binary").alias("_body"),
    )
    local = stored(
        rows.mapInArrow(
            _collapse_batches,
            "doc_id long, row long, grp long, sha string, members long, top_id long, top_row long, body binary",
        ).withColumns({"length": F.octet_length("body"), "head": F.substring("body", 1, HEAD_BYTES)}),
        "exact-dedup",
    )
    columns = ["length", "head", "grp", "top_id", "top_row", "members", "body"]
    firsts = split_openings(local.where("members is not null").select(*columns)).select(*columns)
    merged = (
        firsts.repartition("length", "head")
        .sortWithinPartitions("length", "head")
        .mapInArrow(_merge_runs, "grp long, keep_id long, keep_row long, group_size long")
    )
    return local.select("doc_id", "row", "grp", "sha").join(merged, "grp").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
        *(["row"] if row_col else []),
    )


ship_by_value(__name__)
