"""The chained corpus stages and the toxicity scores on small invented tables."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barlytics.llm.storage import keep_rows, numbered
from barlytics.llm.toxicity import PREFIX_BUCKETS, WordCodes, score_documents, train_on_labels

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def invented(n):
    """Texts of random words; every fifth holds a word that marks it as toxic."""
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    return [" ".join(rng.choices(words, k=20) + ["vile"] * (k % 5 == 0) + rng.choices(words, k=20)) for k in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    texts = invented(600)
    texts[7] = texts[7] + " mail someone@example.com"  # an invented address
    near = " ".join(invented(1_000)[601:605])
    extra = [texts[1], texts[1].upper(), near, near + " more", None, ""]
    rows = [(k, t, "en", "web" if k % 3 else None, len(t or "")) for k, t in enumerate(texts + extra)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(600)], LABELS).write.parquet(f"{out}/labels.parquet")
    return out


def test_pipeline_keeps_one_clean_copy(spark, folder):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    toxic = set(range(0, 600, 5))
    assert len(kept & toxic) <= 0.05 * len(toxic)
    clean = set(range(600)) - toxic - {1}
    assert len(clean - kept) <= 0.02 * len(clean)
    assert kept & {1, 600, 601} == {601}
    assert kept & {602, 603} == {602}
    assert kept & {604, 605} == {605}


def test_stages_keep_columns_and_mask(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id in (6, 7, 604)")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    masked = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert "someone@example.com" not in masked[7].text
    assert masked[7].n_chars == len(masked[7].text)


def test_scores_of_odd_tables(spark):
    labels = spark.createDataFrame([(1, 1, 1), (2, None, None), (None, 0, 1), (1, 1, 1)], LABELS)
    rows = [(1, "some text", "en", None, None), (1, "some text", "en", None, None), (None, None, None, None, None), (3, "", "de", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as score", "0 as toxic", "0 as r")
    scores = score_documents(docs, labels).collect()
    assert len(scores) == 4
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scores)
    assert score_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_one_row_stays_of_copies_without_own_ids(spark):
    texts = invented(6)
    near = " ".join(invented(30)[20:24])
    rows = [(1, texts[1]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (4, texts[3]), (None, texts[4])]
    rows += [(5, near), (5, near + " more"), (None, near + " again")]
    docs = spark.createDataFrame([(k, t, "en", None, len(t)) for k, t in rows], DOCS).repartition(3)
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in exact.collect() if near not in r.text) == sorted(
        [(texts[1], 1), (texts[2], None), (texts[3], 4), (texts[4], None)]
    )
    assert exact.where(exact.text.startswith(near)).count() == 3
    left = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert [r.doc_id for r in left.where(left.text.startswith(near)).collect()] == [5]
    assert left.count() == 5


def test_near_copies_from_four_fifths_on(spark):
    words = [f"w{k}" for k in range(53)]
    texts = [" ".join(words), " ".join(words[:26] + ["changed"] + words[27:])]  # 44 of 54 shingles shared
    apart = " ".join(words[:15] + ["changed"] + words[16:37] + ["again"] + words[38:])  # 39 of 59
    docs = spark.createDataFrame([(k, t, "en", None, len(t)) for k, t in enumerate([*texts, apart])], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_toxicity_learns_from_every_label(spark):
    """Each text has a word of its own; all words of the texts that are not held back get a vector."""
    ids = range(16_000)
    docs = spark.createDataFrame([(i, f"word{i}x") for i in ids], "doc_id long, text string").selectExpr("*", "'en' as lang")
    model = train_on_labels(docs, spark.createDataFrame([(i, 0, i % 2) for i in ids], LABELS), rounds=1)
    words = WordCodes()
    known = [model.words[words.of(f"word{i}x")[0] // PREFIX_BUCKETS].any() for i in ids if zlib.crc32(str(i).encode()) % 3 != 1]
    assert sum(known) > 0.78 * len(known)


def test_keeping_rows_does_not_shuffle_documents(spark):
    """Also when the chosen rows are too many to be broadcast as they are."""
    docs = spark.range(0, 100_000, 1, 3).select((F.col("id") % 1_000).alias("doc_id"), F.col("id").cast("string").alias("text"))
    rows = numbered(docs)
    chosen = rows.where("cast(doc.text as int) % 7 in (0, 3)").select("row")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = keep_rows(rows, chosen.unionByName(chosen))
        plan = kept._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan
    assert sorted(int(r.text) for r in kept.collect()) == [k for k in range(100_000) if k % 7 in (0, 3)]
    assert keep_rows(rows, chosen.limit(0)).count() == 0
