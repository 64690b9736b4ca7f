"""Reference SQL (DuckDB dialect) for the procedure jobs.

Each constant states, over the raw exports registered as views under their
table names, what the matching job in :mod:`loadscope.plans.procedure_jobs`
returns.  The tests run both and compare.  Integer arithmetic is used for
every rounding so both engines agree to the last digit.
"""

from loadscope.plans.source_sql import NON_DML_PROCEDURES_SQL

RESOLVED_CTE = """
resolved AS (
  SELECT s.poll_ts, s.server_name, s.database_name, sch.name AS schema_name, o.name AS procedure_name,
         s.plan_id, s.cached_time, s.last_execution_time, s.total_physical_reads, s.total_worker_time,
         s.total_elapsed_time, s.execution_count
  FROM (SELECT DISTINCT * FROM procedure_snapshots WHERE trim(type) = 'P') s
  JOIN catalog_objects o ON o.object_id = s.object_id AND o.database_name = s.database_name
  LEFT JOIN (SELECT DISTINCT database_name, schema_id, name FROM catalog_schemas) sch
    ON sch.database_name = o.database_name AND sch.schema_id = o.schema_id)"""

ROLLUP_CTE = RESOLVED_CTE + """,
rollup AS (
  SELECT server_name, database_name, poll_ts, schema_name, procedure_name,
         max(cached_time) AS cache_creation_date, max(last_execution_time) AS last_execution_date,
         count(DISTINCT plan_id) AS plans,
         coalesce(hour(max(last_execution_time)) BETWEEN 7 AND 18, false) AS peak,
         CAST(sum(coalesce(total_physical_reads, 0)) AS BIGINT) AS total_physical_reads,
         CAST(sum(coalesce(total_worker_time, 0)) AS BIGINT) AS total_worker_time,
         CAST(sum(coalesce(total_elapsed_time, 0)) AS BIGINT) AS total_elapsed_time,
         CAST(sum(coalesce(execution_count, 0)) AS BIGINT) AS execution_count
  FROM resolved GROUP BY server_name, database_name, poll_ts, schema_name, procedure_name)"""

STAGE1_CTE = """
stage1 AS (
  SELECT DISTINCT database_name,
         CASE WHEN contains(t, '.') THEN split_part(t, '.', 1) ELSE 'dbo' END AS schema_name,
         CASE WHEN contains(t, '.') THEN split_part(t, '.', 2) ELSE t END AS procedure_name
  FROM (SELECT DISTINCT list_name, database_name, line_no, trim(line) AS t FROM name_lists
        WHERE list_name = 'stage1')
  WHERE t <> '')"""


def _replayed(source: str) -> str:
    return f"""
replayed AS (
  SELECT database_name, schema_name, procedure_name, cache_creation_date, ran_on_peak, last_execution_date,
         poll_ts, total_physical_reads, total_worker_time, total_elapsed_time, execution_count
  FROM (SELECT *, bool_or(peak) OVER e AS ran_on_peak,
               row_number() OVER (PARTITION BY database_name, schema_name, procedure_name, cache_creation_date
                                  ORDER BY poll_ts DESC) AS rn
        FROM {source}
        WINDOW e AS (PARTITION BY database_name, schema_name, procedure_name, cache_creation_date))
  WHERE rn = 1)"""


CANDIDATE_ROLLUP_CTE = ROLLUP_CTE + "," + STAGE1_CTE + """,
cand_rollup AS (
  SELECT r.* FROM rollup r
  WHERE EXISTS (SELECT 1 FROM stage1 c WHERE c.database_name = r.database_name
                AND lower(rtrim(c.schema_name)) = lower(rtrim(r.schema_name))
                AND lower(rtrim(c.procedure_name)) = lower(rtrim(r.procedure_name))))"""


def _scoring(candidates: bool) -> str:
    head = (CANDIDATE_ROLLUP_CTE + "," + _replayed("cand_rollup")) if candidates else (ROLLUP_CTE + "," + _replayed("rollup"))
    return head + """,
eligible AS (
  SELECT * FROM (
    SELECT database_name, schema_name, procedure_name, cache_creation_date,
           date_diff('minute', date_trunc('minute', cache_creation_date), date_trunc('minute', last_execution_date)) AS minutes,
           total_physical_reads, total_worker_time, total_elapsed_time, execution_count, ran_on_peak
    FROM replayed)
  WHERE ran_on_peak AND total_physical_reads > 0 AND total_worker_time > 0 AND total_elapsed_time > 0
    AND execution_count > 0 AND minutes > 0),
totals AS (
  SELECT database_name, schema_name, procedure_name, count(*) AS epochs, CAST(sum(minutes) AS BIGINT) AS minutes,
         CAST(sum(total_physical_reads) AS BIGINT) AS total_physical_reads,
         CAST(sum(total_worker_time) AS BIGINT) AS total_worker_time,
         CAST(sum(total_elapsed_time) AS BIGINT) AS total_elapsed_time,
         CAST(sum(execution_count) AS BIGINT) AS execution_count
  FROM eligible GROUP BY ALL),
rates AS (
  SELECT database_name, schema_name, procedure_name,
    ((200 * CAST(total_physical_reads AS HUGEINT) + execution_count) // (2 * CAST(execution_count AS HUGEINT)) + 50) // 100 AS reads_per_call,
    ((200 * CAST(total_worker_time AS HUGEINT) + execution_count) // (2 * CAST(execution_count AS HUGEINT)) + 50) // 100 AS cpu_per_call,
    ((200 * CAST(total_elapsed_time AS HUGEINT) + execution_count) // (2 * CAST(execution_count AS HUGEINT)) + 50) // 100 AS elapsed_per_call,
    ((200 * CAST(execution_count AS HUGEINT) + minutes) // (2 * CAST(minutes AS HUGEINT)) + 50) // 100 AS calls_per_minute
  FROM totals),
waits AS (SELECT *, elapsed_per_call * calls_per_minute AS wait FROM rates),
bounds AS (
  SELECT database_name, count(*) AS n, min(cpu_per_call) AS min_cpu, max(cpu_per_call) AS max_cpu,
         min(reads_per_call) AS min_reads, max(reads_per_call) AS max_reads, min(wait) AS min_wait, max(wait) AS max_wait
  FROM waits GROUP BY database_name),
terms AS (
  SELECT w.database_name, w.schema_name, w.procedure_name, b.n,
    CASE WHEN b.max_cpu = b.min_cpu THEN 0 ELSE (2000000 * (w.cpu_per_call - b.min_cpu) + (b.max_cpu - b.min_cpu)) // (2 * (b.max_cpu - b.min_cpu)) END AS cpu_m,
    CASE WHEN b.max_reads = b.min_reads THEN 0 ELSE (2000000 * (w.reads_per_call - b.min_reads) + (b.max_reads - b.min_reads)) // (2 * (b.max_reads - b.min_reads)) END AS reads_m,
    CASE WHEN b.max_wait = b.min_wait THEN 0 ELSE (2000000 * (w.wait - b.min_wait) + (b.max_wait - b.min_wait)) // (2 * (b.max_wait - b.min_wait)) END AS wait_m
  FROM waits w JOIN bounds b USING (database_name)),
scores AS (
  SELECT database_name, schema_name, procedure_name, n,
         CAST(CAST(cpu_m AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) AS cpu_term,
         CAST(CAST(reads_m AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) AS reads_term,
         CAST(CAST(wait_m AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) AS wait_term,
         cpu_m, reads_m, wait_m
  FROM terms)"""


RESOLVE_PROCEDURES_SQL = "WITH " + RESOLVED_CTE + " SELECT * FROM resolved"

PROCEDURE_ROLLUP_SQL = "WITH " + ROLLUP_CTE + " SELECT * FROM rollup"

REPLAY_PROCEDURE_STATS_SQL = "WITH " + ROLLUP_CTE + "," + _replayed("rollup") + " SELECT * FROM replayed"

_STORED = """
SELECT database_name, schema_name, procedure_name, cache_creation_date, {peak} AS ran_on_peak,
       CAST(total_physical_reads AS DECIMAL(18,0)) AS total_physical_reads,
       CAST(total_worker_time AS DECIMAL(18,0)) AS total_worker_time,
       CAST(total_elapsed_time AS DECIMAL(18,0)) AS total_elapsed_time,
       CAST(execution_count AS DECIMAL(18,0)) AS execution_count, last_execution_date, poll_ts
FROM replayed"""

COLLECT_PROCEDURE_STATS_SQL = ("WITH " + CANDIDATE_ROLLUP_CTE + "," + _replayed("cand_rollup")
                               + _STORED.format(peak="ran_on_peak"))

ALL_PROCEDURE_STATS_SQL = "WITH " + ROLLUP_CTE + "," + _replayed("rollup") + _STORED.format(peak="true")

NEW_EPOCHS_SQL = "WITH " + ROLLUP_CTE + """,
last AS (SELECT server_name, max(poll_ts) AS last_poll FROM rollup GROUP BY server_name),
cur AS (SELECT DISTINCT r.database_name, r.schema_name, r.procedure_name, r.cache_creation_date
        FROM rollup r JOIN last USING (server_name) WHERE r.poll_ts = last.last_poll),
old AS (SELECT r.database_name, r.schema_name, r.procedure_name, r.cache_creation_date
        FROM rollup r JOIN last USING (server_name) WHERE r.poll_ts < last.last_poll)
SELECT * FROM cur WHERE NOT EXISTS (
  SELECT 1 FROM old WHERE old.database_name = cur.database_name AND old.schema_name = cur.schema_name
  AND old.procedure_name = cur.procedure_name AND old.cache_creation_date = cur.cache_creation_date)"""

ELIGIBLE_EPOCHS_SQL = "WITH " + _scoring(False) + """
SELECT database_name, schema_name, procedure_name, cache_creation_date, minutes, total_physical_reads,
       total_worker_time, total_elapsed_time, execution_count FROM eligible"""

PEAK_EPOCHS_SQL = "WITH " + ROLLUP_CTE + "," + _replayed("rollup") + """
SELECT database_name, schema_name, procedure_name, cache_creation_date, ran_on_peak, 'procedure' AS scope
FROM replayed r WHERE EXISTS (SELECT 1 FROM replayed p WHERE p.ran_on_peak AND p.database_name = r.database_name
  AND p.schema_name = r.schema_name AND p.procedure_name = r.procedure_name)"""

PROCEDURE_TOTALS_SQL = "WITH " + _scoring(False) + " SELECT * FROM totals"

PROCEDURE_RATES_SQL = "WITH " + _scoring(False) + """
SELECT database_name, schema_name, procedure_name, CAST(reads_per_call AS DECIMAL(18,0)) AS reads_per_call,
       CAST(cpu_per_call AS DECIMAL(18,0)) AS cpu_per_call, CAST(elapsed_per_call AS DECIMAL(18,0)) AS elapsed_per_call,
       CAST(calls_per_minute AS DECIMAL(18,0)) AS calls_per_minute FROM rates"""

METRIC_BOUNDS_SQL = "WITH " + _scoring(False) + """
SELECT database_name, n, CAST(min_cpu AS DECIMAL(38,0)) AS min_cpu, CAST(max_cpu AS DECIMAL(38,0)) AS max_cpu,
       CAST(min_reads AS DECIMAL(38,0)) AS min_reads, CAST(max_reads AS DECIMAL(38,0)) AS max_reads,
       CAST(min_wait AS DECIMAL(38,0)) AS min_wait, CAST(max_wait AS DECIMAL(38,0)) AS max_wait FROM bounds"""

OBJECTIVE_SCORES_SQL = "WITH " + _scoring(False) + """
SELECT database_name, schema_name, procedure_name, cpu_term, reads_term, wait_term,
       CAST(cpu_term + reads_term + wait_term AS DECIMAL(10,6)) AS objective_value FROM scores"""

RANK_PROCEDURES_SQL = "WITH " + _scoring(True) + """
SELECT database_name, schema_name, procedure_name, 2 AS stage, objective_value,
       CAST(trunc(objective_value) AS INTEGER) AS objective_weight
FROM (SELECT *, CAST(cpu_term + reads_term + wait_term AS DECIMAL(10,6)) AS objective_value FROM scores)
QUALIFY row_number() OVER (PARTITION BY database_name ORDER BY objective_value DESC, schema_name, procedure_name)
        <= (n * 10 + 99) // 100"""

PEAK_WINDOW_COMPARISON_SQL = """
SELECT database_name, schema_name, procedure_name, max(objective_value) FILTER (peak = 'day') AS day_value,
       max(objective_value) FILTER (peak = 'night') AS night_value, max(objective_value) FILTER (peak = 'all') AS all_value
FROM (""" + " UNION ALL ".join(
    f"SELECT *, '{name}' AS peak FROM ({RANK_PROCEDURES_SQL.replace('BETWEEN 7 AND 18', f'BETWEEN {first} AND {last}')})"
    for name, first, last in [("day", 7, 18), ("night", 0, 6), ("all", 0, 23)]) + ") GROUP BY ALL"

RANK_PROCEDURES_WEIGHTED_SQL = "WITH " + _scoring(True) + """,
weighted AS (
  SELECT *, CAST((2 * cpu_m) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6))
          + CAST(reads_m * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6))
          + CAST(((wait_m + 1) // 2) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) AS objective_value
  FROM scores)
SELECT database_name, schema_name, procedure_name, CAST(objective_value AS DECIMAL(10,6)) AS objective_value, rank
FROM (SELECT *, row_number() OVER (PARTITION BY database_name ORDER BY objective_value DESC, schema_name, procedure_name) AS rank
      FROM weighted)
WHERE rank <= (n * 25 + 99) // 100"""

DEPENDENT_TABLES_SQL = RANK_PROCEDURES_SQL.replace("WITH ", "WITH ranked AS (SELECT * FROM (WITH ", 1) + """)),
procs AS (
  SELECT o.object_id, o.database_name, s.name AS schema_name, o.name AS procedure_name
  FROM catalog_objects o JOIN (SELECT DISTINCT database_name, schema_id, name FROM catalog_schemas) s
    ON s.database_name = o.database_name AND s.schema_id = o.schema_id
  WHERE trim(o.type) IN ('P', 'PC'))
SELECT DISTINCT r.database_name, r.schema_name, r.procedure_name, t.name AS table_name, CAST(0 AS BIGINT) AS total_writes
FROM ranked r JOIN procs p USING (database_name, schema_name, procedure_name)
JOIN object_dependencies d ON d.object_id = p.object_id
JOIN catalog_objects t ON t.object_id = d.referenced_major_id AND trim(t.type) = 'U'"""

ACTIVITY_CTE = RESOLVED_CTE + """,
plan_rows AS (
  SELECT server_name, database_name, schema_name, procedure_name, plan_id, poll_ts,
         coalesce(execution_count, 0) AS e, coalesce(total_physical_reads, 0) AS r,
         coalesce(total_worker_time, 0) AS w, coalesce(total_elapsed_time, 0) AS el,
         lag(poll_ts) OVER p IS NULL AS is_new,
         lag(coalesce(execution_count, 0)) OVER p AS pe, lag(coalesce(total_physical_reads, 0)) OVER p AS pr,
         lag(coalesce(total_worker_time, 0)) OVER p AS pw, lag(coalesce(total_elapsed_time, 0)) OVER p AS pel
  FROM resolved WINDOW p AS (PARTITION BY server_name, database_name, plan_id ORDER BY poll_ts)),
activity AS (
  SELECT server_name, database_name, schema_name, procedure_name, poll_ts,
         CAST(sum(CASE WHEN is_new THEN 1 ELSE 0 END) AS BIGINT) AS new_plans,
         CAST(sum(CASE WHEN is_new THEN e ELSE greatest(e - pe, 0) END) AS BIGINT) AS executions,
         CAST(sum(CASE WHEN is_new THEN r ELSE greatest(r - pr, 0) END) AS BIGINT) AS physical_reads,
         CAST(sum(CASE WHEN is_new THEN w ELSE greatest(w - pw, 0) END) AS BIGINT) AS worker_time,
         CAST(sum(CASE WHEN is_new THEN el ELSE greatest(el - pel, 0) END) AS BIGINT) AS elapsed_time
  FROM plan_rows GROUP BY server_name, database_name, schema_name, procedure_name, poll_ts)"""

PROCEDURE_INTERVAL_ACTIVITY_SQL = "WITH " + ACTIVITY_CTE + " SELECT * FROM activity"

PROCEDURE_HOURLY_LOAD_SQL = "WITH " + ACTIVITY_CTE + """
SELECT database_name, schema_name, procedure_name, date_trunc('hour', poll_ts) AS hour, count(*) AS polls,
       CAST(sum(executions) AS BIGINT) AS executions, CAST(sum(physical_reads) AS BIGINT) AS physical_reads,
       CAST(sum(worker_time) AS BIGINT) AS worker_time, CAST(sum(elapsed_time) AS BIGINT) AS elapsed_time
FROM activity GROUP BY ALL"""

FLEET_TOP_PROCEDURES_SQL = "WITH " + ACTIVITY_CTE + """
SELECT server_name, CAST(rank AS INTEGER) AS rank, database_name, schema_name, procedure_name, worker_time FROM (
  SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY worker_time DESC, database_name, schema_name, procedure_name) AS rank
  FROM (SELECT server_name, database_name, schema_name, procedure_name, CAST(sum(worker_time) AS BIGINT) AS worker_time
        FROM activity GROUP BY ALL))
WHERE rank <= 5"""

PLAN_CHURN_SQL = "WITH " + ROLLUP_CTE + """
SELECT a.database_name, a.schema_name, a.procedure_name, a.plans, b.epochs, b.max_plans_at_once, b.first_seen, b.last_seen
FROM (SELECT database_name, schema_name, procedure_name, count(DISTINCT plan_id) AS plans FROM resolved GROUP BY ALL) a
JOIN (SELECT database_name, schema_name, procedure_name, count(DISTINCT cache_creation_date) AS epochs,
             max(plans) AS max_plans_at_once, min(poll_ts) AS first_seen, max(poll_ts) AS last_seen
      FROM rollup GROUP BY ALL) b USING (database_name, schema_name, procedure_name)"""

UNEXECUTED_PROCEDURES_SQL = """
SELECT o.database_name, s.name AS schema_name, o.name AS procedure_name, o.object_id
FROM catalog_objects o LEFT JOIN (SELECT DISTINCT database_name, schema_id, name FROM catalog_schemas) s
  ON s.database_name = o.database_name AND s.schema_id = o.schema_id
WHERE trim(o.type) IN ('P', 'PC')
  AND NOT EXISTS (SELECT 1 FROM procedure_snapshots p WHERE p.object_id = o.object_id AND p.database_name = o.database_name)"""

_PARSED = """
parsed AS (
  SELECT list_name, database_name, line_no,
         CASE WHEN contains(t, '.') THEN split_part(t, '.', 1) ELSE 'dbo' END AS schema_name,
         CASE WHEN contains(t, '.') THEN split_part(t, '.', 2) ELSE t END AS procedure_name
  FROM (SELECT DISTINCT list_name, database_name, line_no, trim(line) AS t FROM name_lists
        WHERE list_name IN ('stage1', 'finalists'))
  WHERE t <> '')"""

PARSE_CANDIDATES_SQL = "WITH " + _PARSED + " SELECT * FROM parsed"

LOAD_CANDIDATES_SQL = "WITH " + _PARSED + """
SELECT DISTINCT database_name, schema_name, procedure_name, 1 AS stage, CAST(NULL AS INTEGER) AS objective_weight
FROM parsed WHERE list_name = 'stage1'"""

LOAD_FINALISTS_SQL = "WITH " + _PARSED + """
SELECT DISTINCT database_name, schema_name, procedure_name, 3 AS stage, CAST(NULL AS INTEGER) AS objective_weight
FROM parsed WHERE list_name = 'finalists'"""

KEY_VIOLATIONS_SQL = "WITH " + _PARSED + """,
keyed AS (SELECT database_name, schema_name, procedure_name, CASE WHEN list_name = 'stage1' THEN 1 ELSE 3 END AS stage,
                 (database_name IS NULL OR database_name = '' OR schema_name IS NULL OR schema_name = ''
                  OR procedure_name IS NULL OR procedure_name = '') AS missing FROM parsed),
counted AS (SELECT database_name, schema_name, procedure_name, stage, count(*) AS n, bool_or(missing) AS m
            FROM keyed GROUP BY ALL)
SELECT database_name, schema_name, procedure_name, stage, 'repeat' AS kind, n AS count FROM counted WHERE n > 1
UNION ALL
SELECT database_name, schema_name, procedure_name, stage, 'null' AS kind, n AS count FROM counted WHERE m"""

UNKNOWN_LIST_NAMES_SQL = "WITH " + _PARSED + """,
lines AS (SELECT DISTINCT list_name, database_name, line_no, line FROM name_lists WHERE trim(line) <> ''),
procs AS (SELECT DISTINCT o.database_name, lower(rtrim(s.name)) AS s, lower(rtrim(o.name)) AS p
          FROM catalog_objects o JOIN (SELECT DISTINCT database_name, schema_id, name FROM catalog_schemas) s
            ON s.database_name = o.database_name AND s.schema_id = o.schema_id
          WHERE trim(o.type) IN ('P', 'PC'))
SELECT l.list_name, l.database_name, l.line_no, l.line FROM lines l
WHERE l.list_name = 'tracked_tables' AND NOT EXISTS (
  SELECT 1 FROM catalog_objects o WHERE trim(o.type) = 'U' AND o.database_name = l.database_name
  AND lower(rtrim(o.name)) = lower(rtrim(l.line)))
UNION ALL
SELECT l.list_name, l.database_name, l.line_no, l.line FROM parsed x
JOIN lines l USING (list_name, database_name, line_no)
WHERE NOT EXISTS (SELECT 1 FROM procs p WHERE p.database_name = x.database_name
  AND p.s = lower(rtrim(x.schema_name)) AND p.p = lower(rtrim(x.procedure_name)))"""

TABLE_CPU_ATTRIBUTION_SQL = "WITH " + ACTIVITY_CTE + """,
cpu AS (SELECT database_name, schema_name, procedure_name, sum(worker_time) AS cpu FROM activity GROUP BY ALL),
procs AS (SELECT o.object_id, o.database_name, s.name AS schema_name, o.name AS procedure_name
          FROM catalog_objects o JOIN (SELECT DISTINCT database_name, schema_id, name FROM catalog_schemas) s
            ON s.database_name = o.database_name AND s.schema_id = o.schema_id WHERE trim(o.type) IN ('P', 'PC')),
uses AS (SELECT DISTINCT u.object_id, r.object_id AS table_id, r.name AS table_name, u.database_name
         FROM (SELECT DISTINCT object_id, referenced_major_id FROM object_dependencies) d
         JOIN catalog_objects u ON u.object_id = d.object_id AND trim(u.type) = 'P'
         JOIN catalog_objects r ON r.object_id = d.referenced_major_id AND trim(r.type) = 'U'
         WHERE u.database_name = r.database_name)
SELECT x.database_name, x.table_id AS object_id, x.table_name, count(DISTINCT x.object_id) AS procedures,
       CAST(sum(c.cpu) AS BIGINT) AS worker_time
FROM uses x JOIN procs p ON p.object_id = x.object_id
JOIN cpu c ON c.database_name = p.database_name AND c.schema_name = p.schema_name AND c.procedure_name = p.procedure_name
GROUP BY x.database_name, x.table_id, x.table_name"""

PROCEDURE_REGRESSIONS_SQL = "WITH " + ROLLUP_CTE + "," + _replayed("rollup") + """,
e AS (SELECT *, row_number() OVER (PARTITION BY database_name, schema_name, procedure_name
                                   ORDER BY cache_creation_date DESC) AS rn
      FROM replayed WHERE execution_count > 0),
agg AS (
  SELECT database_name, schema_name, procedure_name, count(*) AS epochs, max(cache_creation_date) AS latest_epoch,
         sum(CASE WHEN rn = 1 THEN total_worker_time END) AS lw, sum(CASE WHEN rn = 1 THEN execution_count END) AS lc,
         sum(total_worker_time) AS aw, sum(execution_count) AS ac
  FROM e GROUP BY ALL)
SELECT database_name, schema_name, procedure_name, latest_epoch, CAST(lw AS DOUBLE) / lc AS latest_cpu_per_call,
       CAST(aw - lw AS DOUBLE) / (ac - lc) AS earlier_cpu_per_call,
       (CAST(lw AS DOUBLE) / lc) / (CAST(aw - lw AS DOUBLE) / (ac - lc)) AS ratio
FROM agg
WHERE epochs > 1 AND CAST(aw - lw AS DOUBLE) / (ac - lc) > 0
  AND CAST(lw AS DOUBLE) / lc >= 2.0 * (CAST(aw - lw AS DOUBLE) / (ac - lc))"""

WAIT_BY_DATABASE_SQL = "WITH " + ACTIVITY_CTE + """,
h AS (SELECT database_name, date_trunc('hour', poll_ts) AS hour, CAST(sum(elapsed_time) AS BIGINT) AS elapsed_time,
             CAST(sum(worker_time) AS BIGINT) AS worker_time FROM activity GROUP BY ALL)
SELECT database_name, hour, elapsed_time, worker_time, greatest(elapsed_time - worker_time, 0) AS wait_time,
       CASE WHEN elapsed_time > 0 THEN CAST(greatest(elapsed_time - worker_time, 0) AS DOUBLE) / elapsed_time END AS wait_share
FROM h"""

_SOURCE_LISTS = f"""WITH source_lists AS (
  SELECT 'stage1' AS list_name, split_part(path, '/', 2) AS database_name, row_number() OVER () AS line_no, base_name AS line
  FROM ({NON_DML_PROCEDURES_SQL}))"""

SELECT_FROM_SOURCES_SQL = _SOURCE_LISTS + f"""
SELECT r.database_name, r.schema_name, r.procedure_name, r.objective_value, count(DISTINCT lower(rtrim(d.table_name))) AS tables
FROM ({RANK_PROCEDURES_SQL.replace("name_lists", "source_lists")}) r
LEFT JOIN ({DEPENDENT_TABLES_SQL.replace("name_lists", "source_lists")}) d USING (database_name, schema_name, procedure_name)
GROUP BY ALL"""
