"""Trial runs: what would change if a new speech model went live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.pcm import scale_to_float
from earshot.operators.assemble import assemble_audio
from earshot.operators.enrich import enrich_concurrent
from earshot.operators.stitch import stitch_transcripts
from earshot.plans.jobs import speech_model_backend
from earshot.plans.screen import Services, screen_transcripts
from earshot.schemas import TRIAL_VERDICTS
from earshot.sources.tables import read_table
from earshot.storage import saved

KEY = ["session_id", "window_start"]


def trial_speech_model(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the chunk archive with the newest speech model and the one before it; list changed verdicts."""
    models = read_table(spark, folder, "speech_models")
    newest = [r.version for r in models.select("version").distinct().orderBy(F.desc("version")).limit(2).collect()]
    if len(newest) < 2:
        return spark.createDataFrame([], TRIAL_VERDICTS)
    new, old = (speech_model_backend(models, version) for version in newest)
    return compare_speech(read_table(spark, folder, "audio_chunks"), old, new)


def compare_speech(chunks: DataFrame, old, new, services: Services | None = None) -> DataFrame:
    """Windows whose verdict differs between two speech backends.

    The audio is grouped once and heard by both backends in the same task.

    Columns: session_id, window_start, old_text, new_text, old_fact_source, new_fact_source.  The
    links are null where that backend's transcript isn't confirmed.
    """
    services = services or Services()
    heard = assemble_audio(chunks).withColumn("audio_data", scale_to_float("audio_data"))
    for name, backend in (("old", old), ("new", new)):
        heard = enrich_concurrent(heard, "audio_data", backend, output=name, concurrency=services.speech_concurrency,
                                  timeout=services.timeout)
    heard = saved(heard.select(*KEY, "source", F.col("old.body").alias("old"), F.col("new.body").alias("new")), "heard-twice")

    def verdicts(name: str) -> DataFrame:
        texts = saved(stitch_transcripts(heard.withColumn("text", F.col(name))).drop("n_fragments"), f"{name}-texts")
        found = screen_transcripts(texts, services).select(*KEY, F.col("fact_source").alias(f"{name}_fact_source"), F.lit(True).alias(f"{name}_false"))
        return texts.select(*KEY, F.col("text").alias(f"{name}_text")).join(found, KEY, "left")

    same = F.col("old_fact_source").eqNullSafe(F.col("new_fact_source")) & F.col("old_false").eqNullSafe(F.col("new_false"))
    return verdicts("old").join(verdicts("new"), KEY).filter(~same).select(
        *KEY, "old_text", "new_text", "old_fact_source", "new_fact_source")
