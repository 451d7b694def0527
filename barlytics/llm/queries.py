"""The text operators applied to a folder of corpus tables, one function per job.

A folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id,
embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import byte_bpe, chat_format, exact_dedup, license_scan, near_dedup, packing, toxicity
from barlytics.llm import quality_rules as rules
from barlytics.llm.markov_model import score_texts
from barlytics.llm.repeated_passages import remove_repeats
from barlytics.llm.whitening import whiten
from barlytics.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repetition and the keep decision of every document."""
    return rules.quality_rules(read_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequence and offset of every document; near-duplicates never share a sequence."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    clusters = near_dedup.near_dedup(docs, similarity=0.8).groupBy("doc_id").agg(F.min("component_id").alias("cluster"))
    sized = docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    return packing.pack_documents(sized.join(clusters, "doc_id", "left"), length_col="size", cluster_col="cluster")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model trained on the labels table."""
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read counts and digests back from the formatted texts."""
    return chat_format.read_back(chat_format.format_conversations(conversations))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, and whether it is the one."""
    return exact_dedup.exact_dedup(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one that stays."""
    return near_dedup.near_dedup(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that repeat in the corpus are removed."""
    return remove_repeats(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on its four leading principal components, each scaled to variance 1."""
    return whiten(read_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one document in seven, chosen by its id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *scored.columns[2:])
