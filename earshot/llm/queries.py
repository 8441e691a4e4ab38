"""One function per operator that applies it to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.config import work_path
from earshot.llm import (
    bpe,
    credentials,
    decontaminate,
    jaccard,
    licences,
    neighbours,
    quality,
    repeats,
    resampling,
    surrogates,
    token_files,
    toxicity,
    whitening,
)
from earshot.llm.common import read


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; sizes and digests of both results."""
    return bpe.encode_digests(read(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and read back each one's place and checksum."""
    path = work_path(spark, "token-ids")
    token_files.write_token_ids(read(spark, folder, "documents"), path)
    return token_files.token_index(spark, path)


def _fold(folds: int) -> Column:
    """A stable fold number from the document's id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out of training."""
    docs, held_out = read(spark, folder, "documents"), _fold(5) == 0
    labels = read(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _scored(toxicity.score(docs, toxicity.train(docs, labels)), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a third of the labels is held out of training."""
    docs, held_out = read(spark, folder, "documents"), _fold(3) == 1
    labels = read(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _scored(quality.score(docs, quality.train(docs, labels)), held_out)


def pii_surrogates(spark: SparkSession, folder: str, key: str = "earshot") -> DataFrame:
    """Every document with personal data replaced by stand-ins."""
    return surrogates.replace_entities(read(spark, folder, "documents"), key)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, exactly or with a few words changed."""
    return decontaminate.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return licences.find_notices(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove byte strings of 400 or more that occur elsewhere; sizes and a digest of what is left."""
    return repeats.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies."""
    return jaccard.similar_groups(read(spark, folder, "documents"))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those that resemble the benchmark texts."""
    drawn = resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of those with a known shape, and all spans."""
    found = credentials.find_secrets(read(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "named")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four main components; a deviation too large for a long is null."""
    return whitening.whiten(read(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
