"""Reference SQL (DuckDB dialect) for the index usage jobs in :mod:`loadscope.plans.usage_jobs`."""

from loadscope.plans.procedure_sql import DEPENDENT_TABLES_SQL

_BASE = """
usage AS (SELECT DISTINCT * FROM index_usage_snapshots),
polls AS (
  SELECT server_name, poll_ts, lag(poll_ts) OVER (PARTITION BY server_name ORDER BY poll_ts) AS prev_poll
  FROM (SELECT DISTINCT server_name, poll_ts FROM index_usage_snapshots)),
resolved AS (
  SELECT u.*, lower(rtrim(o.name)) AS table_name, o.name AS table_name_cat
  FROM usage u JOIN catalog_objects o ON o.object_id = u.object_id AND trim(o.type) = 'U'
  WHERE EXISTS (SELECT 1 FROM catalog_partitions p WHERE p.object_id = u.object_id AND p.index_id = u.index_id)),
tracked AS (
  SELECT DISTINCT database_name, lower(rtrim(line)) AS table_norm FROM name_lists
  WHERE list_name = 'tracked_tables' AND lower(rtrim(line)) <> '')"""


def _active(table_set: str) -> str:
    return f"""
active AS (
  SELECT r.*, p.prev_poll,
    coalesce(CASE WHEN p.prev_poll IS NULL THEN r.last_user_seek IS NOT NULL ELSE r.last_user_seek >= p.prev_poll END, false) AS seek_active,
    coalesce(CASE WHEN p.prev_poll IS NULL THEN r.last_user_update IS NOT NULL ELSE r.last_user_update >= p.prev_poll END, false) AS update_active
  FROM resolved r JOIN polls p USING (server_name, poll_ts)
  WHERE EXISTS (SELECT 1 FROM {table_set} t WHERE t.database_name = r.database_name AND t.table_norm = r.table_name))"""


_READ_TOTALS = """
read_totals AS (
  SELECT server_name, database_name, table_name, poll_ts, max(last_user_seek) AS last_action_time,
         CAST(sum(coalesce(user_seeks, 0) + coalesce(user_scans, 0) + coalesce(user_lookups, 0)) AS BIGINT) AS total
  FROM active WHERE seek_active GROUP BY server_name, database_name, table_name, poll_ts)"""

_WRITE_TOTALS = """
write_totals AS (
  SELECT server_name, database_name, table_name, poll_ts, max(last_user_update) AS last_action_time,
         CAST(sum(coalesce(user_updates, 0)) AS BIGINT) AS total
  FROM active WHERE update_active {extra} GROUP BY server_name, database_name, table_name, poll_ts)"""


def _deltas(name: str, source: str, action: str) -> str:
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT server_name, database_name, table_name, '{action}' AS action, poll_ts, last_action_time, total,
           CAST(total - coalesce(max(total) OVER (PARTITION BY database_name, table_name ORDER BY poll_ts
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS delta
    FROM {source})
  WHERE delta > 0)"""


_TRACKED_CHAIN = ("WITH " + _BASE + "," + _active("tracked") + "," + _READ_TOTALS + ","
                  + _WRITE_TOTALS.format(extra="") + "," + _deltas("read_deltas", "read_totals", "read") + ","
                  + _deltas("write_deltas", "write_totals", "write"))

ACTIVE_INDEXES_SQL = _TRACKED_CHAIN + """
SELECT server_name, database_name, table_name, object_id, index_id, poll_ts, seek_active, update_active FROM active"""

READ_TOTALS_SQL = _TRACKED_CHAIN + " SELECT * FROM read_totals"

WRITE_TOTALS_SQL = _TRACKED_CHAIN + " SELECT * FROM write_totals"

CAPTURE_READ_METRICS_SQL = _TRACKED_CHAIN + " SELECT * FROM read_deltas"

CAPTURE_WRITE_METRICS_SQL = _TRACKED_CHAIN + " SELECT * FROM write_deltas"

READ_DELTAS_PER_POLL_SQL = _TRACKED_CHAIN + """
SELECT server_name, database_name, table_name, poll_ts, last_action_time, total, delta FROM read_deltas"""

TRACK_DEPENDENT_WRITES_SQL = ("WITH dependent AS (SELECT DISTINCT database_name, lower(rtrim(table_name)) AS table_norm FROM ("
                              + DEPENDENT_TABLES_SQL + ")), " + _BASE + "," + _active("dependent") + ","
                              + _WRITE_TOTALS.format(extra="AND user_updates > 0") + ","
                              + _deltas("dep_deltas", "write_totals", "dependent_write")
                              + " SELECT * FROM dep_deltas")

TRACK_CONTENDED_WRITES_SQL = (
    "WITH RECURSIVE dependent AS (SELECT DISTINCT database_name, lower(rtrim(table_name)) AS table_norm FROM ("
    + DEPENDENT_TABLES_SQL + ")), " + _BASE + "," + _active("dependent") + """,
totals AS (
  SELECT server_name, database_name, table_name, poll_ts, prev_poll, max(last_user_update) AS last_action_time,
         CAST(sum(user_updates) AS BIGINT) AS total,
         row_number() OVER (PARTITION BY server_name, database_name, table_name ORDER BY poll_ts) AS n
  FROM active WHERE seek_active AND user_updates > 0
  GROUP BY server_name, database_name, table_name, poll_ts, prev_poll),
fold AS (
  SELECT *, total AS delta, [{'t': last_action_time, 'v': total}] AS history FROM totals WHERE n = 1
  UNION ALL
  SELECT * EXCLUDE (history), CASE WHEN delta > 0 THEN list_append(history, {'t': last_action_time, 'v': total})
                                   ELSE history END AS history
  FROM (SELECT t.*, t.total - coalesce(list_sort(list_filter(f.history, lambda x: x.t < t.prev_poll), 'DESC')[1].v, 0) AS delta,
               f.history
        FROM fold f JOIN totals t ON t.server_name = f.server_name AND t.database_name = f.database_name
                                 AND t.table_name = f.table_name AND t.n = f.n + 1))
SELECT server_name, database_name, table_name, 'contended_write' AS action, poll_ts, last_action_time, total, delta
FROM fold WHERE delta > 0""")

_MIX = """,
mix AS (
  SELECT database_name, table_name,
         CAST(sum(CASE WHEN action = 'read' THEN delta ELSE 0 END) AS BIGINT) AS reads,
         CAST(sum(CASE WHEN action = 'write' THEN delta ELSE 0 END) AS BIGINT) AS writes
  FROM (SELECT * FROM read_deltas UNION ALL SELECT * FROM write_deltas) GROUP BY database_name, table_name)"""

TABLE_READ_WRITE_MIX_SQL = _TRACKED_CHAIN + _MIX + """
SELECT database_name, table_name, reads, writes, CAST(writes AS DOUBLE) / (reads + writes) AS write_share FROM mix"""

_ROW_COUNTS = """
row_counts AS (
  SELECT o.database_name, s.name AS schema_name, o.name AS table_name, CAST(sum(p.rows) AS BIGINT) AS total_rows
  FROM catalog_objects o
  LEFT JOIN (SELECT DISTINCT database_name, schema_id, name FROM catalog_schemas) s
    ON s.database_name = o.database_name AND s.schema_id = o.schema_id
  JOIN (SELECT DISTINCT * FROM catalog_partitions) p ON p.object_id = o.object_id AND p.index_id IN (0, 1)
  WHERE trim(o.type) = 'U'
    AND EXISTS (SELECT 1 FROM tracked t WHERE t.database_name = o.database_name AND t.table_norm = lower(rtrim(o.name)))
  GROUP BY o.object_id, o.database_name, s.name, o.name)"""

ROW_COUNT_REPORT_SQL = "WITH " + _BASE + "," + _ROW_COUNTS + """
SELECT *, row_number() OVER (ORDER BY total_rows, schema_name, table_name, database_name) AS rank FROM row_counts"""

TRACKED_TABLE_ACTIVITY_SQL = _TRACKED_CHAIN + _MIX + "," + _ROW_COUNTS + """,
names AS (
  SELECT DISTINCT t.database_name, t.table_norm AS table_name FROM tracked t
  WHERE EXISTS (SELECT 1 FROM catalog_objects o WHERE trim(o.type) = 'U' AND o.database_name = t.database_name
                AND lower(rtrim(o.name)) = t.table_norm)),
sizes AS (SELECT database_name, lower(rtrim(table_name)) AS table_name, CAST(sum(total_rows) AS BIGINT) AS total_rows
          FROM row_counts GROUP BY ALL)
SELECT n.database_name, n.table_name, coalesce(s.total_rows, 0) AS total_rows, coalesce(m.reads, 0) AS reads,
       coalesce(m.writes, 0) AS writes,
       CASE WHEN coalesce(s.total_rows, 0) = 0 THEN NULL
            ELSE CAST(coalesce(m.reads, 0) + coalesce(m.writes, 0) AS DOUBLE) / s.total_rows END AS ops_per_row
FROM names n LEFT JOIN sizes s USING (database_name, table_name) LEFT JOIN mix m USING (database_name, table_name)"""

TABLE_SIZES_SQL = """
WITH parts AS (SELECT DISTINCT * FROM catalog_partitions)
SELECT o.database_name, s.name AS schema_name, o.name AS table_name, o.object_id,
       CAST(coalesce((SELECT sum(rows) FROM parts p WHERE p.object_id = o.object_id AND p.index_id IN (0, 1)), 0) AS BIGINT) AS total_rows,
       (SELECT count(*) FROM parts p WHERE p.object_id = o.object_id AND p.index_id IN (0, 1)) AS partitions,
       (SELECT count(DISTINCT index_id) FROM parts p WHERE p.object_id = o.object_id AND p.index_id > 1) AS indexes
FROM catalog_objects o LEFT JOIN (SELECT DISTINCT database_name, schema_id, name FROM catalog_schemas) s
  ON s.database_name = o.database_name AND s.schema_id = o.schema_id
WHERE trim(o.type) = 'U'"""

UNUSED_INDEXES_SQL = "WITH " + _BASE + """
SELECT database_name, object_id, table_name_cat AS table_name, index_id, max(user_updates) AS max_updates
FROM resolved GROUP BY database_name, object_id, index_id, table_name_cat
HAVING max(user_seeks + user_scans + user_lookups) = 0 AND max(user_updates) > 0"""

SERVER_RESTARTS_SQL = """
WITH usage AS (SELECT DISTINCT * FROM index_usage_snapshots),
polls AS (SELECT server_name, poll_ts, lead(poll_ts) OVER (PARTITION BY server_name ORDER BY poll_ts) AS next_poll
          FROM (SELECT DISTINCT server_name, poll_ts FROM usage)),
before AS (SELECT u.*, p.next_poll FROM usage u JOIN polls p USING (server_name, poll_ts) WHERE p.next_poll IS NOT NULL)
SELECT b.server_name, b.next_poll AS poll_ts,
       sum(CASE WHEN n.object_id IS NULL OR n.user_seeks < b.user_seeks OR n.user_scans < b.user_scans
                 OR n.user_lookups < b.user_lookups OR n.user_updates < b.user_updates THEN 1 ELSE 0 END) AS reset_indexes,
       count(*) AS indexes_before
FROM before b LEFT JOIN usage n ON n.server_name = b.server_name AND n.poll_ts = b.next_poll
  AND n.database_name = b.database_name AND n.object_id = b.object_id AND n.index_id = b.index_id
GROUP BY b.server_name, b.next_poll
HAVING reset_indexes > 0"""

CATALOG_GAPS_SQL = """
WITH feeds AS (
  SELECT 'procedure_snapshots' AS feed, object_id, database_name FROM procedure_snapshots
  UNION ALL SELECT 'index_usage_snapshots', object_id, database_name FROM index_usage_snapshots
  UNION ALL SELECT 'object_dependencies', d.referenced_major_id, o.database_name
            FROM object_dependencies d JOIN catalog_objects o ON o.object_id = d.object_id)
SELECT feed, database_name, count(DISTINCT object_id) AS missing_ids, count(*) AS rows
FROM feeds f
WHERE NOT EXISTS (SELECT 1 FROM catalog_objects c WHERE c.object_id = f.object_id AND c.database_name = f.database_name)
GROUP BY feed, database_name"""

STREAM_TABLE_USAGE_SQL = _TRACKED_CHAIN + " SELECT * FROM read_deltas UNION ALL SELECT * FROM write_deltas"

INDEX_FRAGMENTATION_HINTS_SQL = "WITH " + _BASE + """,
rows AS (
  SELECT u.*, p.prev_poll, lag(u.poll_ts) OVER w AS row_before, lag(user_seeks) OVER w AS s, lag(user_scans) OVER w AS c,
         lag(user_lookups) OVER w AS l, lag(user_updates) OVER w AS w
  FROM usage u JOIN polls p USING (server_name, poll_ts)
  WINDOW w AS (PARTITION BY server_name, u.database_name, object_id, index_id ORDER BY u.poll_ts)),
kept AS (
  SELECT *, CASE WHEN row_before = prev_poll AND user_seeks >= s AND user_scans >= c AND user_lookups >= l
                      AND user_updates >= w THEN 1 ELSE 0 END AS k FROM rows),
totals AS (
  SELECT database_name, object_id, index_id,
         CAST(sum(user_seeks + user_scans + user_lookups - CASE WHEN k = 1 THEN s + c + l ELSE 0 END) AS BIGINT) AS reads,
         CAST(sum(user_updates - CASE WHEN k = 1 THEN w ELSE 0 END) AS BIGINT) AS writes
  FROM kept GROUP BY ALL)
SELECT t.database_name, t.object_id, o.name AS table_name, t.index_id, i.name AS index_name, i.type_desc AS index_type,
       i.used_pages, t.reads, t.writes,
       row_number() OVER (PARTITION BY t.object_id ORDER BY t.writes - t.reads DESC, t.index_id) AS rank
FROM totals t JOIN catalog_indexes i ON i.object_id = t.object_id AND i.index_id = t.index_id
JOIN catalog_objects o ON o.object_id = t.object_id AND o.database_name = t.database_name AND trim(o.type) = 'U'
WHERE t.writes > 10 * t.reads"""
