"""Near-duplicate groups by b-bit MinHash.

Each text is a set of five-word shingles.  Its 64 minima give 16 band keys; texts that
share a band are candidates.  Of each minimum only the low 8 bits are kept, packed into
eight integers, and counting equal lanes gives a similarity estimate, corrected for lanes
that agree by chance.  Pairs with a high estimate are confirmed on their full sets.

Texts with equal sets collapse to one representative first.  A band links its members to
its smallest one, so large groups cost one edge per member.  Connected candidates are then
compared exactly, in blocks of bounded size: a group larger than a block is dealt over all
pairs of its blocks, so no task holds more than two blocks and no pair is lost.

Two texts of similarity 0.85 miss each other in all bands with probability
(1 - 0.85**4)**16 = 8e-6, two of similarity 0.8 with 2e-4; an estimate more than 0.28 too
low is rarer still.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.config import ship_by_value, stored
from barlytics.llm.storage import connected_components

SHINGLE_WORDS = 5
MINIMA = 64
BAND_ROWS = 4
LANE_BITS = 8
SIMILARITY = 0.85
ESTIMATE_MARGIN = 0.28
BLOCK_SHINGLES = 500_000

_mix = np.uint64(0x9E3779B97F4A7C15)
_orders = np.random.default_rng(5).integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a shorter text is one shingle, no words none."""
    words = (text or b"").lower().split()
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))][: len(words)], dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = codes[:n].copy()
    for k in range(1, SHINGLE_WORDS):
        mixed *= _mix
        mixed ^= mixed >> np.uint64(29)
        mixed += codes[k : k + n]
    mixed *= _mix
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each of the ``MINIMA`` orders."""
    least = np.full(MINIMA, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 8_192):
        least = np.minimum(least, (shingles[at : at + 8_192] * _orders[:, None]).min(1))
    return least


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of each minimum (after mixing, as products of odd numbers keep low bits apart), in eight integers."""
    return (least ^ least >> np.uint64(33)).astype(np.uint8).view(np.uint64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to each of several, corrected for chance agreement."""
    differ = others ^ one
    for shift in (4, 2, 1):
        differ |= differ >> np.uint64(shift)
    equal = 1 - np.bitwise_count(differ & np.uint64(0x0101010101010101)).sum(1) / MINIMA
    chance = 2.0**-LANE_BITS
    return (equal - chance) / (1 - chance)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            if len(shingles):
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                rows = minima(shingles).reshape(-1, BAND_ROWS)
                bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), k) - 2**63 for k, r in enumerate(rows)])
            else:
                digests.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"],
        )


def linked_pairs(ids: list[int], sets: list[np.ndarray], sides: list[int], similarity: float) -> list[tuple[int, int]]:
    """Enough pairs of similar texts to connect all texts that similar pairs connect.

    With two ``sides`` only pairs across them are compared.  Pairs already connected are
    skipped; the others are estimated from packed bits and confirmed on their full sets.
    """
    m = len(ids)
    sizes = np.array([len(s) for s in sets])
    side = np.array(sides)
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    packed = np.array([packed_bits(minima(s)) for s in sets])
    across = len(set(sides)) > 1
    group = np.arange(m)
    held = np.zeros(int(tokens.max()) + 1, dtype=bool)
    pairs = []
    for i in range(m - 1):
        rest = slice(i + 1, m)
        smaller, larger = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
        able = (group[rest] != group[i]) & (smaller >= similarity * larger)
        if across:
            able &= side[rest] != side[i]
        near = np.flatnonzero(able) + i + 1
        if len(near):
            near = near[estimated_similarity(packed[i], packed[near]) >= similarity - ESTIMATE_MARGIN]
        if not len(near):
            continue
        own = tokens[starts[i] : starts[i] + sizes[i]]
        held[own] = True
        for j in near.tolist():
            if group[j] != group[i]:
                shared = int(np.count_nonzero(held[tokens[starts[j] : starts[j] + sizes[j]]]))
                if 100 * shared >= round(100 * similarity) * (int(sizes[i] + sizes[j]) - shared):
                    group[group == group[j]] = group[i]
                    pairs.append((ids[i], ids[j]))
        held[own] = False
    return pairs


def _compare(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs :func:`linked_pairs` on each run of rows with equal component and block pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, sides = None, [], [], []

        def finish() -> Iterator[pa.RecordBatch]:
            pairs = linked_pairs(ids, sets, sides, similarity) if len(ids) > 1 else []
            if pairs:
                a, b = zip(*pairs)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for component, low, high, block, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (component, low, high) != key:
                    yield from finish()
                    key, ids, sets, sides = (component, low, high), [], [], []
                ids.append(doc_id)
                sets.append(shingle_set(text))
                sides.append(block)
        yield from finish()

    return compare


def near_dedup(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Texts are linked from ``similarity`` (intersection over union of their shingle sets) on;
    a component is everything that links connect, named by its smallest id, which is kept.
    Words are runs of non-space characters, A-Z lower-cased.  NULL texts and texts
    without words are linked with nothing.  Rows that repeat an id share one fate; a row
    without id joins only texts with the same shingles.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("body"))
    signed = stored(
        rows.mapInArrow(_signatures, "doc_id long, n_shingles long, digest binary, bands array<long>"), "near-dedup"
    )
    classes = signed.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("r"), F.min("doc_id").alias("first_id")
    )
    firsts = stored(classes.select("digest", "first_id", "r.n_shingles", "r.bands"), "near-dedup-sets")
    banded = firsts.where("first_id is not null").select(F.col("first_id").alias("a"), F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = connected_components(banded.join(lowest, "band").select("a", "b"), "near-dedup-candidates")
    members = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    weighed = members.join(firsts.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    blocks = weighed.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    dealt = members.join(blocks, "component").select(
        "component", "blocks", F.col("node").alias("doc_id"), F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    )
    compared = (
        rows.join(dealt, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "body")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high", "doc_id")
    )
    links = compared.mapInArrow(_compare(similarity), "a long, b long")
    groups = connected_components(links, "near-dedup-links").withColumnRenamed("node", "first_id")
    named = firsts.select("digest", "first_id").join(groups, "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


ship_by_value(__name__)
