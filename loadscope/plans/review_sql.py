"""Reference SQL (DuckDB dialect) for the reports in :mod:`loadscope.plans.review_jobs`."""

from loadscope.plans.procedure_sql import DEPENDENT_TABLES_SQL, PROCEDURE_INTERVAL_ACTIVITY_SQL, RANK_PROCEDURES_SQL
from loadscope.plans.source_sql import FILE_PARTS_CTE
from loadscope.plans.usage_sql import TRACK_DEPENDENT_WRITES_SQL

FINALIST_REVIEW_SQL = f"""
WITH {FILE_PARTS_CTE},
ranked AS ({RANK_PROCEDURES_SQL}),
calls AS (SELECT database_name, schema_name, procedure_name, CAST(sum(executions) AS BIGINT) AS executions
          FROM ({PROCEDURE_INTERVAL_ACTIVITY_SQL}) GROUP BY ALL),
uses AS (SELECT DISTINCT database_name, schema_name, procedure_name, lower(rtrim(table_name)) AS table_name
         FROM ({DEPENDENT_TABLES_SQL})),
written AS (SELECT database_name, table_name, sum(delta) AS delta FROM ({TRACK_DEPENDENT_WRITES_SQL}) GROUP BY ALL),
tables AS (SELECT u.database_name, schema_name, procedure_name, count(*) AS tables,
                  CAST(coalesce(sum(delta), 0) AS BIGINT) AS table_writes
           FROM uses u LEFT JOIN written w ON w.database_name = u.database_name AND w.table_name = u.table_name GROUP BY ALL),
files AS (
  SELECT o.database_name, s.name AS schema_name, o.name AS procedure_name, NOT bool_or(f.has_dml) AS read_only
  FROM parts f JOIN catalog_objects o ON o.database_name = f.db AND lower(rtrim(o.name)) = lower(rtrim(f.p)) AND trim(o.type) = 'P'
  JOIN (SELECT DISTINCT * FROM catalog_schemas) s ON s.database_name = o.database_name AND s.schema_id = o.schema_id
    AND lower(rtrim(s.name)) = lower(rtrim(f.s))
  GROUP BY ALL)
SELECT database_name, schema_name, procedure_name, r.objective_value, f.read_only, coalesce(c.executions, 0) AS executions,
       coalesce(t.tables, 0) AS tables, coalesce(t.table_writes, 0) AS table_writes,
       CASE WHEN coalesce(c.executions, 0) > 0 THEN CAST(coalesce(t.table_writes, 0) AS DOUBLE) / c.executions END AS writes_per_call
FROM ranked r LEFT JOIN calls c USING (database_name, schema_name, procedure_name)
LEFT JOIN tables t USING (database_name, schema_name, procedure_name)
LEFT JOIN files f USING (database_name, schema_name, procedure_name)"""

TUNING_EFFECT_SQL = f"""
WITH activity AS ({PROCEDURE_INTERVAL_ACTIVITY_SQL}),
sides AS (
  SELECT database_name, schema_name, procedure_name, poll_ts <= TIMESTAMP '2026-03-05' AS early, sum(executions) AS executions,
         sum(worker_time) AS cpu, sum(physical_reads) AS reads, sum(elapsed_time) AS elapsed
  FROM activity GROUP BY ALL HAVING sum(executions) > 0),
costs AS (
  SELECT b.database_name, b.schema_name, b.procedure_name, m.metric, b.executions AS executions_before,
         a.executions AS executions_after,
         CAST(CASE m.metric WHEN 'cpu' THEN b.cpu WHEN 'reads' THEN b.reads ELSE b.elapsed END AS DOUBLE) / b.executions AS cost_before,
         CAST(CASE m.metric WHEN 'cpu' THEN a.cpu WHEN 'reads' THEN a.reads ELSE a.elapsed END AS DOUBLE) / a.executions AS cost_after
  FROM sides b JOIN sides a ON a.database_name = b.database_name AND a.schema_name = b.schema_name
    AND a.procedure_name = b.procedure_name AND b.early AND NOT a.early
  CROSS JOIN (VALUES ('cpu'), ('reads'), ('elapsed')) m(metric)),
changes AS (SELECT *, CASE WHEN cost_before <> 0 THEN cost_after / cost_before END AS change FROM costs),
trends AS (SELECT database_name, metric, median(change) AS database_change FROM changes GROUP BY ALL)
SELECT c.*, database_change, CASE WHEN database_change <> 0 THEN change / database_change END AS net_change
FROM changes c JOIN trends USING (database_name, metric)"""

BLOCKING_SUSPECTS_SQL = f"""
WITH ranked AS ({RANK_PROCEDURES_SQL}),
active AS (SELECT *, greatest(elapsed_time - worker_time, 0) AS wait FROM ({PROCEDURE_INTERVAL_ACTIVITY_SQL}) WHERE executions > 0),
procs AS (
  SELECT o.object_id, o.database_name AS d, s.name AS s, o.name AS p
  FROM catalog_objects o JOIN (SELECT DISTINCT * FROM catalog_schemas) s ON s.database_name = o.database_name AND s.schema_id = o.schema_id
  WHERE trim(o.type) = 'P'),
uses AS (
  SELECT d, s, p, referenced_major_id AS t, bool_or(is_updated) AS writes
  FROM procs JOIN object_dependencies USING (object_id)
  WHERE referenced_major_id IN (SELECT object_id FROM catalog_objects WHERE trim(type) = 'U') GROUP BY ALL),
pairs AS (
  SELECT a.d, a.s, a.p, b.s AS ws, b.p AS wp, count(*) AS shared_tables
  FROM uses a JOIN ranked r ON r.database_name = a.d AND r.schema_name = a.s AND r.procedure_name = a.p
  JOIN uses b ON b.d = a.d AND b.t = a.t AND b.writes AND (b.s <> a.s OR b.p <> a.p) GROUP BY ALL),
polls AS (
  SELECT pairs.*, w.wait, w.executions, x.poll_ts IS NOT NULL AS shared
  FROM pairs JOIN active w ON w.database_name = d AND w.schema_name = s AND w.procedure_name = p
  LEFT JOIN active x ON x.database_name = d AND x.schema_name = ws AND x.procedure_name = wp
    AND x.server_name = w.server_name AND x.poll_ts = w.poll_ts)
SELECT d AS database_name, s AS schema_name, p AS procedure_name, ws AS writer_schema, wp AS writer_name, shared_tables,
       count(*) FILTER (shared) AS shared_polls,
       CAST(sum(wait) FILTER (shared) AS DOUBLE) / sum(executions) FILTER (shared) AS wait_per_call,
       CAST(sum(wait) FILTER (NOT shared) AS DOUBLE) / sum(executions) FILTER (NOT shared) AS other_wait_per_call
FROM polls GROUP BY ALL HAVING count(*) FILTER (shared) > 0"""
