"""earshot: screen live and archived audio for false claims with Spark.

Audio chunks are assembled per session into 4-second segments, transcribed,
stitched into 20-second transcripts, classified and fact-checked through
pluggable service backends that run on the executors.  The same
DataFrame -> DataFrame operators serve batch backfills and Structured
Streaming jobs.

Layout:
    functions/  column expressions (PCM scaling and decoding, WAV bytes, text)
    sources/    readers: message feed, WAV archives, raw PCM blobs, tables
    operators/  assembly, stitching, concurrent enrichment, inference stages
    sinks/      logs, JDBC, alerts, WAV export, chunk feed, result merge
    plans/      composed screening jobs, one job per query, operational audits
    streaming/  standing and replayed streaming jobs

``python -m earshot --list`` names every job; each takes (spark, folder).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
