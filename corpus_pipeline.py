"""Prepare a table of documents as training data: filter, deduplicate, protect and encode it.

``run`` applies the stages in order.  Each stage's result is written as Parquet under the shared
checkpoint folder and read back, so a lost executor or a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import bpe, decontaminate, jaccard, surrogates, toxicity
from earshot.llm.common import read, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; it learns from the folder's labels."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; columns of any name stay as they are."""
    found = ids.select("doc_id").distinct().toDF("earshot_found")
    return docs.join(found, F.col("doc_id") == F.col("earshot_found"), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share an id count as one document; rows without an id stay.
    """
    return without(docs, jaccard.similar_groups(docs).filter("doc_id <> component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat an item of the folder's benchmark."""
    return without(docs, decontaminate.find_leaks(docs, read(spark, sf_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put stand-ins in the place of personal data and bring ``n_chars`` up to date."""
    changed = surrogates.replace_entities(docs, "earshot")
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("personal_data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
