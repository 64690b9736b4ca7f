"""Reference SQL (DuckDB dialect) for the source jobs in :mod:`loadscope.plans.source_jobs`.

DuckDB's regular expressions have no class intersection, so the data-changing
line pattern spells the non-newline blanks out: space, tab, vertical tab, form feed.
"""

_DML = r"(?i)(UPDATE|INSERT INTO|DELETE|MERGE)[ \t\x0B\f]+[A-Za-z\[]"

_FILES = """
files AS (
  SELECT path, text, regexp_extract(path, '([^/]*)$', 1) AS file_name,
         regexp_matches(coalesce(text, ''), '{dml}') AS has_dml
  FROM procedure_sources)""".replace("{dml}", _DML.replace("'", "''"))

FLAG_DML_SQL = "WITH " + _FILES + """
SELECT path, has_dml, regexp_matches(file_name, '(?i)usp_rpt') AS excluded FROM files"""

NON_DML_PROCEDURES_SQL = "WITH " + _FILES + r"""
SELECT path, regexp_replace(file_name, '\.[^.]*$', '') AS base_name FROM files
WHERE NOT has_dml AND NOT regexp_matches(file_name, '(?i)usp_rpt')"""

READ_PROCEDURE_SOURCES_SQL = "WITH " + _FILES + r""",
named AS (SELECT *, regexp_replace(file_name, '\.[^.]*$', '') AS base_name FROM files)
SELECT path, file_name, base_name, lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS extension,
       CASE WHEN contains(base_name, '.') THEN split_part(base_name, '.', 1) END AS schema_name,
       CASE WHEN contains(base_name, '.') THEN substr(base_name, strpos(base_name, '.') + 1) ELSE base_name END AS procedure_name,
       CAST(CASE WHEN coalesce(text, '') = '' THEN 0
            WHEN regexp_matches(text, '[\r\n]$') THEN len(regexp_split_to_array(text, '\r\n|\r|\n')) - 1
            ELSE len(regexp_split_to_array(text, '\r\n|\r|\n')) END AS INTEGER) AS line_count
FROM named"""

FILE_PARTS_CTE = _FILES.replace("files AS", "screened AS") + r""",
named AS (SELECT *, regexp_replace(file_name, '\.[^.]*$', '') AS base_name, split_part(path, '/', 2) AS db FROM screened),
parts AS (SELECT *, CASE WHEN contains(base_name, '.') THEN split_part(base_name, '.', 1) END AS s,
                 CASE WHEN contains(base_name, '.') THEN substr(base_name, strpos(base_name, '.') + 1) ELSE base_name END AS p
          FROM named)"""

SOURCE_DEPENDENCY_MISMATCH_SQL = "WITH " + FILE_PARTS_CTE + r""",
procs AS (
  SELECT o.object_id, o.database_name, sc.name AS schema_name, o.name AS procedure_name
  FROM catalog_objects o JOIN (SELECT DISTINCT database_name, schema_id, name FROM catalog_schemas) sc
    ON sc.database_name = o.database_name AND sc.schema_id = o.schema_id
  WHERE trim(o.type) IN ('P', 'PC'))
SELECT f.path, pr.database_name, pr.schema_name, pr.procedure_name, f.has_dml,
       EXISTS (SELECT 1 FROM object_dependencies d WHERE d.object_id = pr.object_id AND d.is_updated) AS has_updated_dependency
FROM parts f JOIN procs pr ON pr.database_name = f.db AND lower(rtrim(pr.schema_name)) = lower(rtrim(f.s))
  AND lower(rtrim(pr.procedure_name)) = lower(rtrim(f.p))
WHERE f.has_dml <> EXISTS (SELECT 1 FROM object_dependencies d WHERE d.object_id = pr.object_id AND d.is_updated)"""

# The engine has no look-ahead, so each keyword is searched on its own.
UNDECLARED_TABLE_USES_SQL = "WITH " + FILE_PARTS_CTE + r""",
found AS (
  SELECT path, unnest(regexp_extract_all(text, '(?i)(?:^|[^\pL\p{Nd}_@#$])' || k
                      || '\s+((?:\[[^\[\]]*\]|[\pL\p{Nd}_@#$]+)(?:\.(?:\[[^\[\]]*\]|[\pL\p{Nd}_@#$]+))*)', 1)) AS name
  FROM procedure_sources, (VALUES ('FROM'), ('JOIN'), ('INTO'), ('INSERT'), ('UPDATE'), ('DELETE'), ('MERGE')) w(k)),
used AS (
  SELECT path, lower(rtrim(regexp_replace(regexp_extract(name, '(\[[^\[\]]*\]|[\pL\p{Nd}_@#$]+)$', 1), '^\[|\]$', '', 'g'))) AS table_name
  FROM found),
procs AS (
  SELECT o.object_id, o.database_name, sc.name AS schema_name, o.name AS procedure_name
  FROM catalog_objects o JOIN (SELECT DISTINCT database_name, schema_id, name FROM catalog_schemas) sc
    ON sc.database_name = o.database_name AND sc.schema_id = o.schema_id
  WHERE trim(o.type) = 'P')
SELECT pr.object_id, pr.database_name, pr.schema_name, pr.procedure_name, u.table_name, count(*) AS uses
FROM parts f JOIN procs pr ON pr.database_name = f.db AND lower(rtrim(pr.schema_name)) = lower(rtrim(f.s))
  AND lower(rtrim(pr.procedure_name)) = lower(rtrim(f.p))
JOIN used u ON u.path = f.path
WHERE EXISTS (SELECT 1 FROM catalog_objects t WHERE t.database_name = pr.database_name AND trim(t.type) = 'U'
              AND lower(rtrim(t.name)) = u.table_name)
  AND NOT EXISTS (SELECT 1 FROM object_dependencies d JOIN catalog_objects t ON t.object_id = d.referenced_major_id
                  WHERE d.object_id = pr.object_id AND trim(t.type) = 'U' AND t.database_name = pr.database_name
                    AND lower(rtrim(t.name)) = u.table_name)
GROUP BY ALL"""
