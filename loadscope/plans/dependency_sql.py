"""Reference SQL (DuckDB dialect) for the dependency jobs in :mod:`loadscope.plans.dependency_jobs`.

The path closure is a recursive query carrying the path, so no name repeats on it.
"""

_EDGES = """
edges AS (
  SELECT DISTINCT u.database_name, u.object_id, u.name AS object_name, trim(u.type) AS object_type,
         r.object_id AS referenced_id, r.name AS referenced_name, trim(r.type) AS referenced_type
  FROM (SELECT DISTINCT object_id, referenced_major_id FROM object_dependencies) d
  JOIN catalog_objects u ON u.object_id = d.object_id AND trim(u.type) IN ('P', 'V', 'FN')
  JOIN catalog_objects r ON r.object_id = d.referenced_major_id AND trim(r.type) IN ('U', 'P', 'V', 'FN')
  WHERE u.database_name = r.database_name)"""

DEPENDENCY_EDGES_SQL = "WITH " + _EDGES + " SELECT * FROM edges"

_CLOSURE = "WITH RECURSIVE " + _EDGES + """,
ne AS (SELECT DISTINCT database_name, lower(rtrim(object_name)) AS src, lower(rtrim(referenced_name)) AS dst,
              referenced_name AS dst_name, referenced_type AS dst_type FROM edges),
roots AS (SELECT DISTINCT database_name, name AS root_name, lower(rtrim(name)) AS root FROM catalog_objects
          WHERE trim(type) = 'P'),
walk(database_name, root_name, object_name, object_type, node, level, via, path) AS (
  SELECT r.database_name, r.root_name, e.dst_name, e.dst_type, e.dst, 1, r.root_name, [r.root, e.dst]
  FROM roots r JOIN ne e ON e.database_name = r.database_name AND e.src = r.root WHERE e.dst <> r.root
  UNION ALL
  SELECT w.database_name, w.root_name, e.dst_name, e.dst_type, e.dst, w.level + 1, w.object_name,
         list_append(w.path, e.dst)
  FROM walk w JOIN ne e ON e.database_name = w.database_name AND e.src = w.node
  WHERE NOT list_contains(w.path, e.dst))"""

DEPENDENCY_CLOSURE_SQL = _CLOSURE + """
SELECT database_name, root_name, object_name, object_type, level, via FROM walk"""

NESTED_OBJECTS_SQL = _CLOSURE + """
SELECT database_name, root_name, object_name, object_type, level,
       row_number() OVER (PARTITION BY database_name, root_name ORDER BY level, lower(object_name), object_name) AS rank
FROM walk WHERE level >= 3 AND object_type IN ('U', 'V')"""

# Reachability lets a walk come back to its root (a cycle through the root, or a
# self-reference); the path then starts empty instead of holding the root.
REACHABLE_OBJECTS_SQL = (_CLOSURE.replace("[r.root, e.dst]", "[e.dst]")
                         .replace(" WHERE e.dst <> r.root", "")) + """
SELECT database_name, root_name, object_name, object_type, min(level) AS min_level FROM walk GROUP BY ALL"""

DEPENDENCY_CYCLES_SQL = "WITH RECURSIVE " + _EDGES + """,
pp AS (SELECT DISTINCT object_id AS src, referenced_id AS dst FROM edges
       WHERE object_type = 'P' AND referenced_type = 'P'),
reach(src, dst) AS (SELECT src, dst FROM pp UNION SELECT r.src, p.dst FROM reach r JOIN pp p ON p.src = r.dst),
mutual AS (SELECT a.src AS node, a.dst AS other FROM reach a JOIN reach b ON a.src = b.dst AND a.dst = b.src),
grp AS (SELECT node, least(node, min(other)) AS group_id FROM mutual GROUP BY node),
sizes AS (SELECT group_id, count(*) AS size FROM grp GROUP BY group_id),
names AS (SELECT DISTINCT object_id, database_name, object_name FROM edges)
SELECT n.database_name, g.node AS object_id, n.object_name AS procedure_name, g.group_id, s.size
FROM grp g JOIN sizes s USING (group_id) JOIN names n ON n.object_id = g.node
WHERE s.size >= 2 OR EXISTS (SELECT 1 FROM pp WHERE pp.src = g.node AND pp.dst = g.node)"""
