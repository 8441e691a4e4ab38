"""The screening job: from audio chunks to confirmed false claims.

    chunks -> 4 s segments -> speech -> 20 s transcripts -> classify
           -> keep flagged -> fact-check -> keep confirmed

Physical plan.  The audio is shuffled once, on (session_id, 4-second window);
the speech call runs in the reducing tasks, once per segment, and only short
texts are shuffled again, on (session_id, 20-second window), for stitching.
Classification and fact-checking are narrow and run in the same tasks as the
stitching.  A busy session is spread over its
windows, never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from earshot.config import AUDIO_WINDOW, TEXT_WINDOW
from earshot.operators.assemble import assemble_audio
from earshot.operators.backends import ChecksumSpeech, KeywordClassifier, KeywordFactChecker
from earshot.operators.enrich import per_task_concurrency
from earshot.operators.inference import (
    CLASSIFIER_CONCURRENCY,
    FACT_CHECK_CONCURRENCY,
    SPEECH_CONCURRENCY,
    classify_transcripts,
    fact_check_claims,
    filter_confirmed,
    transcribe_segments,
)
from earshot.operators.stitch import stitch_transcripts
from earshot.schemas import SCREENED_COLUMNS


@dataclass
class Services:
    """The three backends of the screening flow and their calls in flight per task.

    For a service whose limit is global, derive the per-task figure with
    ``Services.within_budgets`` (or ``per_task_concurrency``).
    """
    speech: object = field(default_factory=ChecksumSpeech)
    classifier: object = field(default_factory=KeywordClassifier)
    fact_checker: object = field(default_factory=KeywordFactChecker)
    speech_concurrency: int = SPEECH_CONCURRENCY
    classifier_concurrency: int = CLASSIFIER_CONCURRENCY
    fact_check_concurrency: int = FACT_CHECK_CONCURRENCY
    timeout: float = 600.0

    def within_budgets(self, spark: SparkSession, speech: int, classifier: int,
                       fact_check: int) -> "Services":
        """Set calls in flight per task from cluster-wide budgets per service."""
        self.speech_concurrency = per_task_concurrency(spark, speech)
        self.classifier_concurrency = per_task_concurrency(spark, classifier)
        self.fact_check_concurrency = per_task_concurrency(spark, fact_check)
        return self


def transcripts_from_chunks(chunks: DataFrame, services: Services, *, repeat_tail: bool = False,
                            order: Sequence[str] = ("ts", "seq"),
                            audio_window: str = AUDIO_WINDOW,
                            text_window: str = TEXT_WINDOW) -> DataFrame:
    """Assemble, transcribe and stitch: one row per session and text window."""
    segments = assemble_audio(chunks, audio_window, repeat_tail=repeat_tail, order=order)
    fragments = transcribe_segments(segments.drop("n_chunks"), services.speech,
                                    concurrency=services.speech_concurrency,
                                    timeout=services.timeout)
    return stitch_transcripts(fragments, text_window, time_col="window_start")


def screen_transcripts(transcripts: DataFrame, services: Services) -> DataFrame:
    """Classify every transcript, fact-check the flagged ones, keep the confirmed."""
    predictions = classify_transcripts(transcripts, services.classifier,
                                       concurrency=services.classifier_concurrency,
                                       timeout=services.timeout)
    verdicts = fact_check_claims(predictions, services.fact_checker,
                                 concurrency=services.fact_check_concurrency,
                                 timeout=services.timeout)
    return filter_confirmed(verdicts).select(*SCREENED_COLUMNS)


def screen_claims(chunks: DataFrame, services: Services | None = None, *,
                  repeat_tail: bool = False, order: Sequence[str] = ("ts", "seq"),
                  audio_window: str = AUDIO_WINDOW, text_window: str = TEXT_WINDOW) -> DataFrame:
    """Confirmed false claims in a chunk table, one row per session and text window.

    ``chunks`` needs session_id, source, ts, the ``order`` columns and
    audio_data.  Exact repeats of a chunk count once.
    """
    services = services or Services()
    transcripts = transcripts_from_chunks(chunks, services, repeat_tail=repeat_tail, order=order,
                                          audio_window=audio_window, text_window=text_window)
    return screen_transcripts(transcripts.drop("n_fragments"), services)
