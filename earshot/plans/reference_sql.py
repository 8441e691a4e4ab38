"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each statement reads the archive tables registered as views under their own
names and recomputes a job's output from first principles (lists, lambdas and
window functions, no shared code), so the tests can compare the two.  The
offline service rules are restated here in SQL.
"""

# Little-endian signed 16-bit samples of a blob, read two hex digits at a time; an odd last byte is dropped.
_PCM_SAMPLES = """list_transform(range(octet_length(pcm) // 2), lambda i:
    (((('0x' || substr(hex(pcm), 4 * i + 3, 2) || substr(hex(pcm), 4 * i + 1, 2))::INTEGER) + 32768)
      % 65536 - 32768)::SMALLINT)"""

_ARCHIVE_CHUNKS = "chunk AS (SELECT DISTINCT session_id, source, ts, seq, audio_data FROM audio_chunks),"

_BLOB_CHUNKS = ("chunk AS (SELECT session_id, NULL::VARCHAR AS source, captured_at AS ts, blob_id AS seq, "
                + _PCM_SAMPLES + " AS audio_data FROM pcm_blobs WHERE pcm IS NOT NULL),")

_SEGMENTS = """
seg AS (
  SELECT session_id, epoch_us(ts) // 4000000 AS w,
         list(audio_data ORDER BY ts, seq) AS parts,
         list(source ORDER BY ts, seq) AS sources,
         count(*) AS n
  FROM chunk GROUP BY session_id, w)
"""

ASSEMBLED_SEGMENTS_SQL = "WITH " + _ARCHIVE_CHUNKS + _SEGMENTS + """
SELECT session_id, to_timestamp(w * 4) AS window_start, to_timestamp(w * 4 + 4) AS window_end,
       sources[1] AS source, n::INTEGER AS n_chunks, flatten(parts) AS audio_data
FROM seg"""

REPEAT_TAIL_SEGMENTS_SQL = "WITH " + _ARCHIVE_CHUNKS + _SEGMENTS + """
SELECT session_id, to_timestamp(w * 4) AS window_start, to_timestamp(w * 4 + 4) AS window_end,
       sources[1] AS source, n::INTEGER AS n_chunks,
       flatten(list_transform(parts, lambda x, i: CASE WHEN i = 1 THEN x ELSE list_concat(x, x) END))
         AS audio_data
FROM seg"""

SCALED_CHUNKS_SQL = """
SELECT DISTINCT session_id, seq, source, ts,
       list_transform(audio_data, lambda x: (x::DOUBLE / 32768.0)::FLOAT) AS audio_data
FROM audio_chunks"""

# Speech rule: k = sum(sample[i] * (i + 1)) mod 17, non-negative; the text is 'w' and two digits.
_SPEECH_WORD = ("'w' || lpad(((coalesce(list_sum(list_transform({a}, lambda x, i: x::BIGINT * i)), 0)"
                " % 17 + 17) % 17)::VARCHAR, 2, '0')")

SPEECH_TEXTS_SQL = "WITH " + _ARCHIVE_CHUNKS + _SEGMENTS + """
SELECT session_id, to_timestamp(w * 4) AS window_start, to_timestamp(w * 4 + 4) AS window_end,
       sources[1] AS source, """ + _SPEECH_WORD.format(a="flatten(parts)") + """ AS text
FROM seg"""

# Stitching rule: drop null and empty pieces; join with one space unless the left piece
# ends with, or the right one starts with, a space.
_STITCH = """
grp AS (
  SELECT session_id, epoch_us(window_start) // 20000000 AS w,
         list(text ORDER BY window_start) AS texts,
         list(source ORDER BY window_start) AS sources, count(*) AS n
  FROM {frags} GROUP BY session_id, w),
kept AS (SELECT *, list_filter(texts, lambda x: x IS NOT NULL AND x <> '') AS k FROM grp),
transcript AS (
  SELECT session_id, to_timestamp(w * 20) AS window_start, to_timestamp(w * 20 + 20) AS window_end,
         sources[1] AS source, n::INTEGER AS n_fragments,
         coalesce(array_to_string(list_transform(k, lambda x, i:
             CASE WHEN i > 1 AND NOT (ends_with(k[i - 1], ' ') OR starts_with(x, ' '))
                  THEN ' ' || x ELSE x END), ''), '') AS text
  FROM kept)
"""

_ARCHIVE_TRANSCRIPTS = ("WITH frag AS (SELECT DISTINCT session_id, window_start, source, text "
                        "FROM transcript_fragments), " + _STITCH.format(frags="frag"))

STITCHED_TRANSCRIPTS_SQL = _ARCHIVE_TRANSCRIPTS + "SELECT * FROM transcript"

# Classifier rule: w03, w07 or w11 (case-sensitive).  Fact-check rule: w03 or w07, w03 first.
_FLAGGED = "(contains(text, 'w03') OR contains(text, 'w07') OR contains(text, 'w11'))"
_CONFIRMED = "(contains(text, 'w03') OR contains(text, 'w07'))"
_FACT_SOURCE = ("CASE WHEN contains(text, 'w03') THEN 'https://facts.example/w03' "
                "WHEN contains(text, 'w07') THEN 'https://facts.example/w07' END")

CLASSIFIED_TRANSCRIPTS_SQL = _ARCHIVE_TRANSCRIPTS + f"""
SELECT session_id, window_start, window_end, source, text, {_FLAGGED} AS is_fake_news FROM transcript"""

FACT_CHECKED_TRANSCRIPTS_SQL = _ARCHIVE_TRANSCRIPTS + f"""
SELECT session_id, window_start, window_end, source, text, {_CONFIRMED} AS is_fake_news,
       {_FACT_SOURCE} AS fact_source
FROM transcript WHERE {_FLAGGED}"""

_SCREENED = f"""
SELECT session_id, window_start, window_end, source, text, true AS is_fake_news,
       {_FACT_SOURCE} AS fact_source
FROM transcript WHERE {_FLAGGED} AND {_CONFIRMED}"""

CONFIRMED_ARCHIVE_CLAIMS_SQL = _ARCHIVE_TRANSCRIPTS + _SCREENED

_SPOKEN = """
spoken AS (
  SELECT session_id, to_timestamp(w * 4) AS window_start, sources[1] AS source,
         """ + _SPEECH_WORD.format(a="{audio}") + """ AS text
  FROM seg),
"""

CONFIRMED_CLAIMS_SQL = ("WITH " + _ARCHIVE_CHUNKS + _SEGMENTS + "," + _SPOKEN.format(audio="flatten(parts)")
                        + _STITCH.format(frags="spoken") + _SCREENED)

CONFIRMED_BLOB_CLAIMS_SQL = ("WITH " + _BLOB_CHUNKS + _SEGMENTS + "," + _SPOKEN.format(audio="flatten(parts)")
                             + _STITCH.format(frags="spoken") + _SCREENED)

DECODED_PCM_BLOBS_SQL = ("SELECT blob_id, session_id, captured_at, CASE WHEN pcm IS NOT NULL THEN "
                         + _PCM_SAMPLES + " END AS audio_data FROM pcm_blobs")

CLASSIFIER_REQUESTS_SQL = _ARCHIVE_TRANSCRIPTS + """
SELECT session_id, window_start, '{"fake_news":' || to_json(text) || '}' AS request FROM transcript"""

CONFIRMED_CLAIMS_REPEAT_TAIL_SQL = (
    "WITH " + _ARCHIVE_CHUNKS + _SEGMENTS + ","
    + _SPOKEN.format(audio="flatten(list_transform(parts, lambda x, i: "
                           "CASE WHEN i = 1 THEN x ELSE list_concat(x, x) END))")
    + _STITCH.format(frags="spoken") + _SCREENED)

# Compact JSON in the field order source, audio_data, session_id; a null source is left out.
PUBLISHED_FEED_MESSAGES_SQL = """
SELECT encode(session_id) AS key,
       '{' || CASE WHEN source IS NULL THEN '' ELSE '"source":' || to_json(source) || ',' END
           || '"audio_data":[' || array_to_string(audio_data, ',') || '],"session_id":'
           || to_json(session_id) || '}' AS value,
       ts, seq
FROM (SELECT DISTINCT session_id, source, ts, seq, audio_data FROM audio_chunks)"""

FLAGGED_DELIVERIES_SQL = "SELECT * FROM screen_results WHERE flagged"

CONFIRMED_DELIVERIES_SQL = "SELECT * FROM screen_results WHERE confirmed IS TRUE"

SPEECH_REPLY_TEXTS_SQL = """
SELECT call_id, session_id, window_start, coalesce(body, '') AS text
FROM service_replies WHERE stage = 'speech' AND status = 200"""

CLASSIFIER_REPLY_FLAGS_SQL = """
SELECT call_id, session_id, window_start, coalesce(contains(body, 'true'), false) AS is_fake_news
FROM service_replies WHERE stage = 'classify' AND status = 200"""

# A reply is readable when it is a JSON object; the flag is boolean true or the string 'true'
# in any case; the source is kept only when it is a string.
FACT_CHECK_REPLY_VERDICTS_SQL = """
SELECT call_id, session_id, window_start,
  CASE WHEN ok THEN CASE json_type(oj, '$.is_fake_news')
                      WHEN 'BOOLEAN' THEN json_extract(oj, '$.is_fake_news')::BOOLEAN
                      WHEN 'VARCHAR' THEN lower(json_extract_string(oj, '$.is_fake_news')) = 'true'
                      ELSE false END END AS is_fake_news,
  CASE WHEN ok AND json_type(oj, '$.fact_source') = 'VARCHAR'
       THEN json_extract_string(oj, '$.fact_source') END AS fact_source,
  NOT ok AS decode_error
FROM (SELECT *, coalesce(json_type(vj) = 'OBJECT', false) AS ok,
             CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS oj
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS vj
            FROM service_replies WHERE stage = 'fact_check' AND status = 200))"""

FAILED_CALLS_SQL = """
SELECT call_id, stage, session_id, window_start, status, error
FROM service_replies WHERE status IS NULL OR status <> 200"""

DISTINCT_FEED_POSITIONS_SQL = "SELECT DISTINCT * FROM feed_records"

PREDICTION_LOG_LINES_SQL = """
SELECT session_id, window_start, batch_id,
       coalesce(source, 'null') || ':' || CASE WHEN flagged THEN 'true' ELSE 'false' END || ':' || text
         AS line
FROM screen_results"""

CONFIRMED_LOG_LINES_SQL = """
SELECT session_id, window_start, batch_id, coalesce(source, 'null') || ':true:' || text AS line
FROM screen_results WHERE confirmed IS TRUE"""

JDBC_RESULT_ROWS_SQL = """
SELECT source, session_id AS sessionid, text AS audiodata, true AS isfakenews
FROM screen_results WHERE confirmed IS TRUE"""

LATEST_CONFIRMED_RESULTS_SQL = """
SELECT session_id, window_start, source, text, fact_source, batch_id
FROM (SELECT DISTINCT * FROM screen_results WHERE confirmed IS TRUE)
QUALIFY row_number() OVER (PARTITION BY session_id, window_start ORDER BY batch_id DESC) = 1"""

SERVICE_CALL_STATS_SQL = """
WITH t AS (
  SELECT stage, session_id, window_start, count(*) AS n,
         sum(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS ok,
         sum(CASE WHEN status IS NULL OR status <> 200 THEN 1 ELSE 0 END) AS failed,
         sum(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS transport,
         sum(latency_ms) AS latency_sum, max(latency_ms) AS latency_max
  FROM service_replies GROUP BY stage, session_id, window_start)
SELECT stage, sum(n)::BIGINT AS calls, sum(ok)::BIGINT AS succeeded, sum(failed)::BIGINT AS failed,
       sum(transport)::BIGINT AS transport_errors,
       sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)::BIGINT AS retried_targets,
       round(sum(latency_sum)::DOUBLE / sum(n), 3) AS mean_latency_ms, max(latency_max) AS max_latency_ms
FROM t GROUP BY stage"""

RETRY_OUTCOMES_SQL = """
SELECT stage, session_id, window_start, count(*)::BIGINT AS n_calls,
       sum(CASE WHEN status IS NULL OR status <> 200 THEN 1 ELSE 0 END)::BIGINT AS n_failed,
       coalesce(max(CASE WHEN status = 200 THEN sent_at END)
                > min(CASE WHEN status IS NULL OR status <> 200 THEN sent_at END), false) AS recovered,
       min(CASE WHEN status IS NULL OR status <> 200 THEN sent_at END) AS first_failure_at,
       min(CASE WHEN status = 200 THEN sent_at END) AS first_success_at
FROM service_replies GROUP BY stage, session_id, window_start
HAVING sum(CASE WHEN status IS NULL OR status <> 200 THEN 1 ELSE 0 END) > 0"""

REPLAY_DIVERGENCE_SQL = """
WITH d AS (SELECT DISTINCT session_id, window_start, batch_id, flagged, confirmed, fact_source FROM screen_results),
w AS (
  SELECT session_id, window_start, count(DISTINCT batch_id)::BIGINT AS n_deliveries,
         min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
         arg_min({'flagged': flagged, 'confirmed': confirmed, 'fact_source': fact_source}, batch_id) AS f,
         arg_max({'flagged': flagged, 'confirmed': confirmed, 'fact_source': fact_source}, batch_id) AS l
  FROM d GROUP BY session_id, window_start)
SELECT session_id, window_start, n_deliveries, first_batch_id, last_batch_id,
       f.flagged AS first_flagged, l.flagged AS last_flagged, f.confirmed AS first_confirmed,
       l.confirmed AS last_confirmed, f.fact_source AS first_fact_source, l.fact_source AS last_fact_source
FROM w
WHERE n_deliveries > 1 AND (f.flagged IS DISTINCT FROM l.flagged OR f.confirmed IS DISTINCT FROM l.confirmed
                            OR f.fact_source IS DISTINCT FROM l.fact_source)"""

SESSION_SCREENING_SUMMARY_SQL = """
WITH w AS (
  SELECT session_id, window_start, arg_max({'flagged': flagged, 'confirmed': confirmed}, batch_id) AS l,
         count(*) AS n, count(DISTINCT batch_id) AS batches
  FROM screen_results GROUP BY session_id, window_start)
SELECT session_id, count(*)::BIGINT AS windows,
       sum(CASE WHEN l.flagged THEN 1 ELSE 0 END)::BIGINT AS flagged,
       sum(CASE WHEN l.confirmed THEN 1 ELSE 0 END)::BIGINT AS confirmed,
       min(window_start) AS first_window, max(window_start) AS last_window,
       sum(n)::BIGINT AS deliveries, sum(CASE WHEN batches > 1 THEN 1 ELSE 0 END)::BIGINT AS replayed_windows
FROM w GROUP BY session_id"""

DELIVERY_DELAY_SQL = """
SELECT batch_id, count(*)::BIGINT AS deliveries,
       round(min(d), 3) AS min_delay_s, round(avg(d), 3) AS mean_delay_s, round(max(d), 3) AS max_delay_s
FROM (SELECT batch_id, (epoch_us(emitted_at) - epoch_us(window_end)) / 1000000.0 AS d FROM screen_results)
GROUP BY batch_id"""

CLAIM_SPREAD_SQL = """
WITH airings AS (
  SELECT session_id, window_start, arg_max(struct_pack(s := fact_source, t := text), batch_id) AS r
  FROM screen_results WHERE confirmed GROUP BY ALL)
SELECT r.s AS fact_source, count(*) AS n_airings, count(DISTINCT session_id) AS n_sessions,
       min(window_start) AS first_heard, max(window_start) AS last_heard,
       first(session_id ORDER BY window_start, session_id) AS first_session_id,
       first(r.t ORDER BY window_start, session_id) AS first_text
FROM airings WHERE r.s IS NOT NULL GROUP BY r.s
"""

RECHECKED_CLAIMS_SQL = "WITH stored AS (" + LATEST_CONFIRMED_RESULTS_SQL + f"), answer AS (SELECT *, {_FACT_SOURCE} AS link, {_CONFIRMED} AS still FROM stored)" + """
SELECT session_id, window_start, text, fact_source AS old_fact_source, CASE WHEN still THEN link END AS fact_source,
       CASE WHEN NOT still THEN 'withdrawn' WHEN fact_source IS NOT DISTINCT FROM link THEN 'kept' ELSE 'updated' END AS outcome
FROM answer"""

CLAIM_NETWORKS_SQL = "WITH RECURSIVE airing AS (SELECT DISTINCT session_id, fact_source FROM (" + LATEST_CONFIRMED_RESULTS_SQL + """)
  WHERE fact_source IS NOT NULL),
link AS (SELECT DISTINCT a.session_id AS x, b.session_id AS y FROM airing a JOIN airing b USING (fact_source)),
reach(x, y) AS (SELECT x, y FROM link UNION SELECT r.x, l.y FROM reach r JOIN link l ON r.y = l.x),
network AS (SELECT x AS session_id, min(y) AS network_id FROM reach GROUP BY x)
SELECT session_id, network_id, count(DISTINCT n.session_id) OVER w AS n_sessions, any_value(claims) AS n_claims
FROM network n JOIN (SELECT network_id, count(DISTINCT fact_source) AS claims FROM network JOIN airing USING (session_id) GROUP BY ALL)
  USING (network_id) GROUP BY session_id, network_id WINDOW w AS (PARTITION BY network_id)"""

_CUE_TIME = """(lpad((({t}) // 3600000000)::VARCHAR, greatest(2, length((({t}) // 3600000000)::VARCHAR))::INTEGER, '0') || ':' ||
  lpad((({t}) // 60000000 % 60)::VARCHAR, 2, '0') || ':' || lpad((({t}) // 1000000 % 60)::VARCHAR, 2, '0') || '.' ||
  lpad((({t}) // 1000 % 1000)::VARCHAR, 3, '0'))"""

SESSION_CAPTIONS_SQL = _ARCHIVE_TRANSCRIPTS + ", claim AS (" + _SCREENED + """),
timed AS (SELECT DISTINCT ON (session_id, window_start) *, min(window_start) OVER (PARTITION BY session_id) AS first FROM transcript_fragments),
cue AS (SELECT t.session_id, t.window_start, c.fact_source,
    """ + _CUE_TIME.format(t="epoch_us(t.window_start) - epoch_us(first)") + " || ' --> ' || " + _CUE_TIME.format(
        t="epoch_us(t.window_end) - epoch_us(first)") + """ || chr(10) || coalesce('[false: ' || c.fact_source || '] ', '') ||
    replace(replace(replace(trim(regexp_replace(t.text, '[ \\t\\n\\r]+', ' ', 'g'), ' '), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || chr(10) || chr(10) AS body
  FROM timed t LEFT JOIN claim c ON c.session_id = t.session_id AND epoch_us(t.window_start) // 20000000 = epoch_us(c.window_start) // 20000000
  WHERE regexp_matches(t.text, '[^ \\t\\n\\r]'))
SELECT session_id, count(*) AS n_cues, count(fact_source) AS n_marked,
       'WEBVTT' || chr(10) || chr(10) || string_agg(body, '' ORDER BY window_start) AS captions
FROM cue GROUP BY session_id"""

REFERENCE_SQL: dict[str, str] = {
    "assemble_audio": ASSEMBLED_SEGMENTS_SQL,
    "assemble_audio_repeat_tail": REPEAT_TAIL_SEGMENTS_SQL,
    "normalize_pcm": SCALED_CHUNKS_SQL,
    "transcribe_segments": SPEECH_TEXTS_SQL,
    "stitch_transcripts": STITCHED_TRANSCRIPTS_SQL,
    "classify_transcripts": CLASSIFIED_TRANSCRIPTS_SQL,
    "fact_check_claims": FACT_CHECKED_TRANSCRIPTS_SQL,
    "screen_transcript_archive": CONFIRMED_ARCHIVE_CLAIMS_SQL,
    "screen_claims": CONFIRMED_CLAIMS_SQL,
    "screen_claims_repeat_tail": CONFIRMED_CLAIMS_REPEAT_TAIL_SQL,
    "screen_claims_live_services": CONFIRMED_CLAIMS_SQL,
    "screen_pcm_blobs": CONFIRMED_BLOB_CLAIMS_SQL,
    "decode_pcm_table": DECODED_PCM_BLOBS_SQL,
    "build_classifier_requests": CLASSIFIER_REQUESTS_SQL,
    "filter_flagged": FLAGGED_DELIVERIES_SQL,
    "filter_confirmed": CONFIRMED_DELIVERIES_SQL,
    "decode_speech_replies": SPEECH_REPLY_TEXTS_SQL,
    "decode_classifier_replies": CLASSIFIER_REPLY_FLAGS_SQL,
    "decode_fact_check_replies": FACT_CHECK_REPLY_VERDICTS_SQL,
    "route_failed_calls": FAILED_CALLS_SQL,
    "dedupe_feed_replays": DISTINCT_FEED_POSITIONS_SQL,
    "sink_chunk_feed": PUBLISHED_FEED_MESSAGES_SQL,
    "sink_prediction_log": PREDICTION_LOG_LINES_SQL,
    "sink_confirmed_log": CONFIRMED_LOG_LINES_SQL,
    "sink_jdbc_confirmed": JDBC_RESULT_ROWS_SQL,
    "upsert_confirmed_results": LATEST_CONFIRMED_RESULTS_SQL,
    "trace_claim_spread": CLAIM_SPREAD_SQL,
    "link_claim_networks": CLAIM_NETWORKS_SQL,
    "caption_sessions": SESSION_CAPTIONS_SQL,
    "service_call_stats": SERVICE_CALL_STATS_SQL,
    "retry_outcomes": RETRY_OUTCOMES_SQL,
    "replay_divergence": REPLAY_DIVERGENCE_SQL,
    "session_screening_summary": SESSION_SCREENING_SUMMARY_SQL,
    "delivery_delay": DELIVERY_DELAY_SQL,
}
