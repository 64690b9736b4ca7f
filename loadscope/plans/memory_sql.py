"""Reference SQL (DuckDB dialect) for the memory-pressure jobs in :mod:`loadscope.plans.memory_jobs`."""

from loadscope.plans.procedure_sql import ACTIVITY_CTE

_SAMPLES = """
samples AS (
  SELECT server_name, poll_ts, CAST(max(cntr_value) AS BIGINT) AS ple FROM perf_counters
  WHERE trim(counter_name) = 'Page life expectancy' AND contains(lower(trim(object_name)), 'manager')
  GROUP BY server_name, poll_ts)"""

TRACK_MEMORY_PRESSURE_SQL = "WITH " + _SAMPLES + " SELECT * FROM samples"

PLE_HOURLY_SQL = "WITH " + _SAMPLES + """
SELECT server_name, date_trunc('hour', poll_ts) AS hour, count(*) AS samples, min(ple) AS min_ple,
       avg(CAST(ple AS DOUBLE)) AS mean_ple, max(ple) AS max_ple
FROM samples GROUP BY ALL"""

PLE_DROP_EVENTS_SQL = "WITH " + _SAMPLES + """
SELECT server_name, poll_ts, ple, previous_ple, CAST(ple AS DOUBLE) / previous_ple AS ratio FROM (
  SELECT *, lag(ple) OVER (PARTITION BY server_name ORDER BY poll_ts) AS previous_ple FROM samples)
WHERE ple * 2 < previous_ple"""

MEMORY_PRESSURE_CAUSES_SQL = "WITH " + _SAMPLES + "," + ACTIVITY_CTE + """,
falls AS (
  SELECT * FROM (
    SELECT *, lag(ple) OVER w AS previous_ple, lag(poll_ts) OVER w AS since
    FROM samples WINDOW w AS (PARTITION BY server_name ORDER BY poll_ts))
  WHERE ple * 2 < previous_ple),
causes AS (
  SELECT f.server_name, f.poll_ts, f.ple, a.database_name, a.schema_name, a.procedure_name,
         CAST(sum(a.executions) AS BIGINT) AS executions, CAST(sum(a.physical_reads) AS BIGINT) AS physical_reads
  FROM falls f JOIN activity a ON a.server_name = f.server_name AND a.poll_ts > f.since AND a.poll_ts <= f.poll_ts
  GROUP BY ALL HAVING sum(a.physical_reads) > 0)
SELECT *, CAST(physical_reads AS DOUBLE) / sum(physical_reads) OVER (PARTITION BY server_name, poll_ts) AS read_share,
       CAST(row_number() OVER (PARTITION BY server_name, poll_ts
            ORDER BY physical_reads DESC, database_name, schema_name, procedure_name) AS INTEGER) AS rank
FROM causes"""

PLE_LOAD_CORRELATION_SQL = "WITH " + _SAMPLES + """,
batch AS (SELECT server_name, poll_ts, max(cntr_value) AS requests FROM perf_counters
          WHERE trim(counter_name) = 'Batch Requests/sec' GROUP BY ALL),
rates AS (
  SELECT server_name, poll_ts, CAST(requests - prev AS DOUBLE) / secs AS rate FROM (
    SELECT *, lag(requests) OVER w AS prev,
           (epoch_us(poll_ts) - epoch_us(lag(poll_ts) OVER w)) / 1e6 AS secs
    FROM batch WINDOW w AS (PARTITION BY server_name ORDER BY poll_ts))
  WHERE prev IS NOT NULL AND requests >= prev AND secs > 0),
j AS (SELECT s.server_name, CASE WHEN r.rate IS NOT NULL THEN CAST(s.ple AS DOUBLE) END AS ple, r.rate
      FROM samples s LEFT JOIN rates r USING (server_name, poll_ts))
SELECT server_name, count(rate) AS n,
       CASE WHEN count(rate) >= 3 AND var_pop(ple) > 0 AND var_pop(rate) > 0 THEN corr(ple, rate) END AS correlation
FROM j GROUP BY server_name"""
