"""Finding licence notices in texts, in SQL expressions only.

Texts become hashed five-word shingles.  Overlapping windows of shingles are reduced
to MinHash values; a window that shares a value with a notice's window retrieves that
notice.  Each retrieved notice is then checked once against the whole text: it counts as
found when the text contains at least 80 % of its shingles and, for every similar notice
of another licence, at least half of the shingles that tell the two apart.

Windows start at every fourth shingle of a text and at every shingle of a notice, so a
notice of seven shingles or more has an aligned window wherever it stands.  An undamaged
window of four shingles collides for certain; with one shingle changed (similarity 3/5), four
bands still collide with probability 1 - 0.4**4 = 0.97.  The single shingles of shorter
notices are looked up instead.  Of a long notice, 16 stretches of four windows each are
looked up; they are spread evenly, so changes to a fifth of it leave most of them whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.license_notices import usual_notices

SHINGLE_WORDS = 5
WINDOW = 4
STRIDE = 4
BAND_MASKS = (0, 0x5851F42D4C957F2D, 0x2545F4914F6CDD1D, -0x61C8864680B583EB)
STRETCHES = 16
CONTAINED = 0.8
SIMILAR = 0.6


def _shingled(rows: DataFrame) -> DataFrame:
    """Adds ``shingles``, 64-bit hashes of five successive words, to rows with ``text``."""
    words = rows.withColumn("words", F.expr(r"array_remove(split(lower(text), '[^\\p{L}\\p{N}]+'), '')"))
    parts = ", ".join(f"get(words, i + {k})" for k in range(SHINGLE_WORDS))
    count = f"greatest(size(words) - {SHINGLE_WORDS - 1}, 0)"
    return words.withColumn("shingles", F.expr(f"transform(slice(words, 1, {count}), (w, i) -> xxhash64({parts}))")).drop("words")


def _keys(stride: int, single: str) -> Column:
    """``array<struct<key, at>>``: MinHash values of the windows and, under ``single``, the bare shingles.

    A band's order is the shingle hash with the band's mask applied by exclusive or.
    """
    bands = ", ".join(
        f"struct(xxhash64({b}, array_min(transform(slice(shingles, p + 1, {WINDOW}), s -> s ^ {mask}L))) AS key, p AS at)"
        for b, mask in enumerate(BAND_MASKS)
    )
    starts = f"CASE WHEN size(shingles) >= {WINDOW} THEN sequence(0, size(shingles) - {WINDOW}, {stride}) ELSE array() END"
    windows = f"flatten(transform({starts}, p -> array({bands})))"
    bare = f"CASE WHEN {single} THEN transform(shingles, (s, i) -> struct(s AS key, i AS at)) ELSE array() END"
    return F.expr(f"concat({windows}, {bare})")


def _telling(notices: list) -> list[list[list[int]]]:
    """Per notice, for each similar notice of another licence, the shingles that only the first one has."""
    holders = defaultdict(list)
    for i, notice in enumerate(notices):
        for s in notice.own:
            holders[s].append(i)
    sets = [set(n.own) for n in notices]
    out = []
    for i, notice in enumerate(notices):
        shared = Counter(j for s in notice.own for j in holders[s] if notices[j].license != notice.license)
        apart = {frozenset(sets[i] - sets[j]) for j, n in shared.items() if n >= SIMILAR * len(notice.own)}
        out.append([sorted(a) for a in apart if a])
    return out


def notice_tables(spark: SparkSession, notices: dict[str, str | list[str]]) -> tuple[list, list]:
    """``(notice, keys)`` and ``(notice, license, own, telling)``: lookup keys and shingles of each notice."""
    texts = [(k, t) for k, v in notices.items() for t in ([v] if isinstance(v, str) else v)]
    rows = spark.createDataFrame(texts, "license string, text string").coalesce(1)
    spread = F.greatest(F.lit(1), F.floor(F.size("shingles") / (STRIDE * STRETCHES)))
    keyed = (
        _shingled(rows)
        .select(
            "license",
            F.array_distinct("shingles").alias("own"),
            F.filter(_keys(1, f"size(shingles) < {WINDOW + STRIDE - 1}"), lambda k: F.floor(k["at"] / STRIDE) % spread == 0).alias("k"),
        )
        .select("license", "own", F.array_distinct("k.key").alias("keys"))
        .collect()
    )
    known = [n for n in keyed if n.own]
    return [(i, n["keys"]) for i, n in enumerate(known)], [(i, n.license, n.own, t) for i, (n, t) in enumerate(zip(known, _telling(known)))]


def scan_licenses(docs: DataFrame, notices: dict[str, str | list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text and licence found in it: ``doc_id, license, containment, first_shingle``.

    Case and punctuation do not matter.  Texts of fewer than five words, NULL texts and
    notices of fewer than five words match nothing.  Rows with equal or NULL ids are
    scanned one by one.  ``notices`` maps names to one text or several, by default the usual
    wordings, headers and full texts; it is held in every task, so it should stay within
    some thousand entries.  ``containment`` is that of the best matching text.
    """
    spark = docs.sparkSession
    keys, known = notice_tables(spark, usual_notices() if notices is None else notices)
    if not known:
        return spark.createDataFrame([], "doc_id bigint, license string, containment double, first_shingle int")
    table = spark.createDataFrame(known, "notice int, license string, own array<long>, telling array<array<long>>")
    lookup = spark.createDataFrame([(keys,)], "lookup array<struct<notice: int, keys: array<long>>>")
    wanted = ", ".join(f"{k}L" if k > -(2**63) else "long(-9223372036854775808)" for k in sorted({k for _, own in keys for k in own}))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.col(text_col).cast("string").alias("text"),
    )
    shingled = _shingled(rows.where("text is not null")).drop("text")
    # Outer explosions keep Spark from computing the keys a second time for a filter of its own.
    hits = shingled.withColumn("found", F.array_distinct(F.transform(_keys(STRIDE, "true"), lambda k: k["key"]))).select(
        "doc_id", "row", "shingles", F.explode_outer(F.expr(f"filter(array(filter(found, k -> k IN ({wanted}))), h -> size(h) > 0)")).alias("hits")
    ).where("hits is not null")
    retrieved = hits.crossJoin(F.broadcast(lookup)).select(
        "doc_id",
        "row",
        "shingles",
        F.explode_outer(F.expr("transform(filter(lookup, n -> arrays_overlap(n.keys, hits)), n -> n.notice)")).alias("notice"),
    )
    checked = retrieved.join(F.broadcast(table), "notice").select(
        "doc_id", "row", "license", "shingles", "telling", F.size("own").alias("size"), F.array_intersect("shingles", "own").alias("shared")
    )
    return (
        checked.where(F.size("shared") >= CONTAINED * F.col("size"))
        .where("forall(telling, t -> 2 * size(array_intersect(t, shared)) >= size(t))")
        .select(
            "doc_id",
            "row",
            "license",
            (F.size("shared") / F.col("size")).alias("containment"),
            (F.expr("array_position(shingles, shared[0])") - 1).cast("int").alias("at"),
        )
        .groupBy("row", "doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("at").alias("first_shingle"))
        .drop("row")
    )
