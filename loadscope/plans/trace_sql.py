"""Reference SQL (DuckDB dialect) for the trace jobs in :mod:`loadscope.plans.trace_jobs`."""

_FILTERED = """
events AS (SELECT DISTINCT ON (event_id) * FROM trace_events ORDER BY event_id),
filtered AS (
  SELECT event_id, event_time, event_class, server_name, database_name, object_name,
         CASE WHEN event_class IN (10, 11) THEN NULL ELSE text_data END AS text_data
  FROM events
  WHERE event_class IN (10, 11, 181, 182, 183, 184, 185, 186, 187, 188, 191, 192, 196)
    AND (text_data IS NULL OR NOT contains(lower(text_data), 'sp_trace')))"""

_FINALISTS = """
finalists AS (
  SELECT DISTINCT database_name, trim(regexp_extract(line, '([^.]*)$', 1)) AS procedure_name
  FROM name_lists WHERE list_name = 'finalists' AND trim(regexp_extract(line, '([^.]*)$', 1)) <> '')"""

FILTER_TRACE_EVENTS_SQL = "WITH " + _FILTERED + " SELECT * FROM filtered"

CAPTURE_TRACE_SQL = "WITH " + _FILTERED + "," + _FINALISTS + """
SELECT * FROM filtered f WHERE EXISTS (
  SELECT 1 FROM finalists n WHERE n.database_name = f.database_name
  AND contains(lower(f.object_name), lower(n.procedure_name)))"""

_CALLS = """
calls AS (
  SELECT server_name, database_name, lower(rtrim(object_name)) AS object_name, event_time, duration, cpu, reads
  FROM (SELECT DISTINCT ON (event_id) * FROM trace_events ORDER BY event_id)
  WHERE event_class = 10 AND object_name IS NOT NULL)"""

TRACE_CALL_VOLUME_SQL = "WITH " + _CALLS + """
SELECT server_name, database_name, object_name, date_trunc('hour', event_time) AS hour, count(*) AS calls,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS duration, CAST(coalesce(sum(cpu), 0) AS BIGINT) AS cpu,
       CAST(coalesce(sum(reads), 0) AS BIGINT) AS reads
FROM calls GROUP BY ALL"""

PROCEDURE_CALL_DURATIONS_SQL = "WITH " + _CALLS + """
SELECT database_name, object_name, count(*) AS calls,
       CAST(quantile_disc(duration, 0.5) AS BIGINT) AS median, CAST(quantile_disc(duration, 0.95) AS BIGINT) AS p95,
       max(duration) AS max_duration
FROM calls WHERE duration IS NOT NULL GROUP BY ALL"""

REPEATED_REQUESTS_BY_LOGIN_SQL = """
WITH calls AS (
  SELECT DISTINCT event_id, event_time, server_name, spid, database_name, lower(rtrim(object_name)) AS object_name,
         lower(text_data) AS request
  FROM trace_events WHERE event_class = 10 AND object_name IS NOT NULL AND text_data IS NOT NULL),
sessions AS (
  SELECT server_name, spid, login_time, max_by(lower(rtrim(login_name)), session_id) AS login_name,
         max_by(coalesce(logout_time, TIMESTAMP '9999-12-31'), session_id) AS logout_time
  FROM trace_sessions GROUP BY ALL),
held AS (
  SELECT c.*, CASE WHEN s.logout_time >= c.event_time THEN s.login_name ELSE '' END AS login_name
  FROM calls c ASOF LEFT JOIN sessions s
    ON s.server_name = c.server_name AND s.spid = c.spid AND c.event_time >= s.login_time)
SELECT login_name, database_name, object_name, count(*) AS calls, count(DISTINCT request) AS distinct_requests,
       count(*) - count(DISTINCT request) AS repeated_calls
FROM held GROUP BY login_name, database_name, object_name"""

REPLAY_WORKLOAD_SQL = """
WITH calls AS (
  SELECT DISTINCT event_id, event_time, server_name, spid, database_name, object_name, text_data AS command
  FROM trace_events WHERE event_class = 10 AND text_data IS NOT NULL AND NOT contains(lower(text_data), 'sp_trace')),
sessions AS (
  SELECT server_name, spid, login_time, max_by({'id': session_id, 'login': login_name, 'until': logout_time}, session_id) AS s
  FROM trace_sessions GROUP BY ALL),
held AS (
  SELECT c.*, CASE WHEN s.s.until IS NULL OR s.s.until >= c.event_time THEN s.s.id END AS session_id,
         CASE WHEN s.s.until IS NULL OR s.s.until >= c.event_time THEN s.s.login END AS login_name
  FROM calls c ASOF LEFT JOIN sessions s
    ON s.server_name = c.server_name AND s.spid = c.spid AND c.event_time >= s.login_time),
kept AS (SELECT DISTINCT event_id FROM (""" + CAPTURE_TRACE_SQL + """))
SELECT event_id, server_name, spid, session_id, login_name, database_name, row_number() OVER w AS seq,
       epoch_us(event_time) - epoch_us(min(event_time) OVER (PARTITION BY server_name)) AS offset_us,
       epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS pause_us, command,
       event_id IN (SELECT event_id FROM kept) AS is_finalist
FROM held WINDOW w AS (PARTITION BY server_name, spid, session_id ORDER BY event_time, event_id)"""
