"""From raw documents to packed training sequences, as a chain of stored stages.

Every stage reads all rows its predecessor kept and is written as Parquet before the next
one starts, so a lost executor costs at most part of one stage.  All stages but the last
return the columns of ``documents``.  Both deduplication stages decide on single rows, so
one document of each group stays even where ids repeat or are NULL; NULL texts count as
empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.config import work_dir
from barlytics.llm.exact_dedup import exact_dedup
from barlytics.llm.near_dedup import near_dedup
from barlytics.llm.packing import pack_documents
from barlytics.llm.personal_data import masked_text
from barlytics.llm.storage import keep_rows, numbered
from barlytics.llm.toxicity import threshold, toxicity_score, train_on_labels
from barlytics.sources.tables import read_table

# Documents that share this much of their five-word shingles are near-duplicates.
NEAR_COPY = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's threshold."""
    model = train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < threshold(F.col("lang"), model))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each set of equal texts."""
    rows = numbered(docs)
    return keep_rows(rows, exact_dedup(rows.select("row", "doc.doc_id", "doc.text"), row_col="row").where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    rows = numbered(docs)
    groups = near_dedup(rows.select("row", "doc.text"), NEAR_COPY, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    return keep_rows(rows, groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(first).select("first.row"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", masked_text(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's output is stored in the shared checkpoint folder."""
    out = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
