"""Jobs that publish what was heard: caption files of whole sessions, and the graph of who aired which claim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.config import TEXT_WINDOW, work_path
from earshot.operators.components import connected_groups
from earshot.operators.stitch import stitch_transcripts
from earshot.plans.screen import Services, screen_transcripts
from earshot.sinks.results import confirmed_deliveries, latest_deliveries
from earshot.sources.tables import read_table
from earshot.storage import saved

WHITE = "[ \\t\\n\\r]+"
CUE_HOUR = 3600 * 1_000_000  # captions are first joined within hours, then to whole files


def caption_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived session as a WebVTT caption file, written to a table and read back."""
    fragments = read_table(spark, folder, "transcript_fragments")
    transcripts = stitch_transcripts(fragments).drop("n_fragments")
    return saved(session_captions(fragments, screen_transcripts(transcripts, Services())), "captions")


def _clock(micros: Column) -> Column:
    """HH:MM:SS.mmm, cut to milliseconds; hours take more digits if needed."""
    pad = lambda n, width: F.when(F.length(n.cast("string")) >= width, n.cast("string")).otherwise(F.lpad(n.cast("string"), width, "0"))
    whole = lambda x, unit: F.floor(x / unit)
    ms = whole(micros, 1000)
    return F.concat(pad(whole(ms, 3_600_000), 2), F.lit(":"), pad(whole(ms, 60_000) % 60, 2), F.lit(":"),
                    pad(whole(ms, 1000) % 60, 2), F.lit("."), pad(ms % 1000, 3))


def session_captions(fragments: DataFrame, claims: DataFrame) -> DataFrame:
    """One WebVTT file per session, with a cue for each fragment that holds text.

    Times count from the session's first fragment, even one without text.  A cue in the window of
    one of the confirmed ``claims`` starts with ``[false: <source link>]``.

    Columns: session_id, n_cues, n_marked, captions.
    """
    once = fragments.dropDuplicates(["session_id", "window_start"])
    starts = once.groupBy("session_id").agg(F.min("window_start").alias("first"))
    text = F.trim(F.regexp_replace("text", WHITE, " "))
    for sign, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(sign), F.lit(name))
    links = claims.select("session_id", F.col("window_start").alias("claim_start"),
                          F.concat(F.lit("[false: "), F.coalesce("fact_source", F.lit("")), F.lit("] ")).alias("mark"))
    since = lambda time: F.unix_micros(time) - F.unix_micros("first")
    cues = (once.filter(F.col("text").rlike("[^ \\t\\n\\r]")).withColumn("claim_start", F.window("window_start", TEXT_WINDOW)["start"])
                .join(links, ["session_id", "claim_start"], "left").join(starts, "session_id")
                .select("session_id", F.unix_micros("window_start").alias("at"), F.col("mark").isNotNull().alias("marked"),
                        F.concat(_clock(since("window_start")), F.lit(" --> "), _clock(since("window_end")), F.lit("\n"),
                                 F.coalesce("mark", F.lit("")), text, F.lit("\n\n")).alias("cue")))
    joined = lambda part: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", part))), lambda c: c[part]), "")
    hours = (cues.groupBy("session_id", F.floor(F.col("at") / CUE_HOUR).alias("hour"))
                 .agg(joined("cue").alias("part"), F.count("*").alias("n"), F.count_if("marked").alias("m")).withColumnRenamed("hour", "at"))
    return hours.groupBy("session_id").agg(F.sum("n").alias("n_cues"), F.sum("m").alias("n_marked"),
                                           F.concat(F.lit("WEBVTT\n\n"), joined("part")).alias("captions"))


def link_claim_networks(spark: SparkSession, folder: str) -> DataFrame:
    """The graph of sessions and the claims they aired, as node and edge tables, and its connected networks."""
    airings = latest_deliveries(confirmed_deliveries(read_table(spark, folder, "screen_results")))
    return claim_networks(airings, work_path(spark, "claim-graph"))


def claim_networks(airings: DataFrame, out: str) -> DataFrame:
    """The networks of sessions that share claims; the graph is written under ``out`` for a graph database.

    ``<out>/nodes`` has id and kind (session or claim), ``<out>/edges`` has session_id,
    fact_source and n_airings.  Airings without a source link name no claim and are left out.

    One row per session: session_id, network_id (the smallest session of its network), n_sessions, n_claims.
    """
    spark = airings.sparkSession
    (airings.filter(F.col("fact_source").isNotNull()).groupBy("session_id", "fact_source")
            .agg(F.count("*").alias("n_airings")).write.parquet(f"{out}/edges"))
    edges = spark.read.parquet(f"{out}/edges")
    node = lambda column, kind: edges.select(F.col(column).alias("id"), F.lit(kind).alias("kind")).distinct()
    node("session_id", "session").unionByName(node("fact_source", "claim")).write.parquet(f"{out}/nodes")

    # A claim links each of its sessions to the first one, so a common claim makes no more links than it has sessions.
    heads = edges.groupBy("fact_source").agg(F.min("session_id").alias("head"))
    member = connected_groups(edges.join(heads, "fact_source").select("session_id", "head"))
    member = saved(member.select(F.col("node").alias("session_id"), F.col("root").alias("network_id")), "networks")
    sessions = member.groupBy("network_id").agg(F.count("*").alias("n_sessions"))
    claims = heads.join(member, F.col("head") == F.col("session_id")).groupBy("network_id").agg(F.count("*").alias("n_claims"))
    return member.join(sessions.join(claims, "network_id"), "network_id").select("session_id", "network_id", "n_sessions", "n_claims")
