"""Best-fit packing of documents into fixed-size training sequences, with conflicts.

No sequence holds two documents of one source or of one duplicate cluster.  Each
open bin carries a bitmap of its sources and one of its clusters.  Bins are ordered
by free room; the search starts at the tightest bin that is large enough and goes on
to its successors until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.config import ship_by_value

CAPACITY = 8_192
SHARD_DOCS = 2_000


def _bits(values: pd.Series) -> list[int]:
    """One bit per value that occurs twice or more; a value that occurs once cannot conflict."""
    codes = pd.factorize(values)[0]
    often = np.bincount(codes[codes >= 0], minlength=1) > 1 if len(codes) else np.array([False])
    dense = np.cumsum(often) - 1
    return [1 << int(dense[c]) if c >= 0 and often[c] else 0 for c in codes]


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each item.  ``sources`` and ``clusters`` are bitmaps.

    Items are placed longest first.  ``room`` is sorted by free space; ``used`` holds the
    two bitmaps of each bin.  Full bins leave the list.
    """
    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    room: list[tuple[int, int]] = []
    used: list[tuple[int, int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, cluster = sizes[i], sources[i], clusters[i]
        at = bisect_left(room, (size, 0))
        while at < len(room) and (used[room[at][1]][0] & source or used[room[at][1]][1] & cluster):
            at += 1
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b = capacity, len(used)
            used.append((0, 0))
        places[i] = (b, capacity - free)
        used[b] = (used[b][0] | source, used[b][1] | cluster)
        if free > size:
            insort(room, (free - size, b))
    return places


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    shard_docs: int = SHARD_DOCS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    length_col: str | None = None,
    cluster_col: str | None = None,
) -> DataFrame:
    """Place every document: ``doc_id, piece, bin_id, bin_offset, length``.

    Lengths are UTF-8 bytes plus one separator, or ``length_col`` (token counts).  A
    document longer than ``capacity`` is cut into full pieces, which fill a bin each,
    and a rest.  ``cluster_col`` names the duplicate cluster of a document, NULL for none; without
    it, texts that are equal after lower-casing form one.
    A NULL or empty text still takes its separator; a NULL source conflicts with
    nothing; repeated rows are packed as often as they occur.  Other columns are ignored.

    Documents are dealt over shards of about ``shard_docs`` by a hash of id and text,
    so a source with a third of all rows, or a large cluster, is spread evenly, and each
    shard is packed alone.  Only ids, lengths and keys are shuffled.
    """
    length = F.col(length_col).cast("long") if length_col else F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    cluster = F.col(cluster_col).cast("string") if cluster_col else F.xxhash64(F.lower(F.coalesce(F.col(text_col), F.lit(""))))
    keys = docs.select(
        F.col(id_col).cast("string").alias("doc_id"),
        F.greatest(F.coalesce(length, F.lit(1)), F.lit(1)).cast("long").alias("size"),
        F.col(source_col).cast("string").alias("source"),
        cluster.alias("cluster"),
    )
    shards = max(1, -(-docs.count() // shard_docs))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        shard = int(pdf["shard"].iloc[0])
        pdf = pdf.sort_values(["size", "doc_id", "cluster"], ignore_index=True)
        full = (pdf["size"] // capacity).to_numpy()
        rest = (pdf["size"] % capacity).to_numpy()
        part = np.flatnonzero(rest)
        places = best_fit(
            rest[part].tolist(),
            [b for b, r in zip(_bits(pdf["source"]), rest) if r],
            [b for b, r in zip(_bits(pdf["cluster"]), rest) if r],
            capacity,
        )
        opened = max((b for b, _ in places), default=-1) + 1
        whole = np.repeat(np.arange(len(pdf)), full)
        piece = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
        rows = np.concatenate([part, whole])
        ids = pdf["doc_id"].iloc[rows].reset_index(drop=True)
        bins = np.concatenate([np.array([b for b, _ in places], dtype=np.int64), opened + np.arange(len(whole))])
        return pd.DataFrame(
            {
                "doc_id": ids,
                "piece": np.concatenate([full[part], piece]).astype(np.int64),
                "bin_id": [f"{shard}-{b}" for b in bins],
                "bin_offset": np.concatenate([np.array([o for _, o in places], dtype=np.int64), np.zeros(len(whole), dtype=np.int64)]),
                "length": np.concatenate([rest[part], np.full(len(whole), capacity)]).astype(np.int64),
            }
        )

    dealt = keys.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", F.lit(1)), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(
        pack, "doc_id string, piece long, bin_id string, bin_offset long, length long"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


ship_by_value(__name__)
