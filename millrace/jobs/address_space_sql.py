"""DuckDB SQL reference queries for the address space jobs."""

from millrace.sources.opcua import BUILT_IN_TYPES

DISCOVERED_VARIABLES = f"""
WITH RECURSIVE nodes AS (SELECT *, coalesce(display_name, '') AS name FROM opcua_nodes),
entered AS (
    SELECT server_id, node_id, 0 AS depth, name AS browse_path FROM nodes WHERE parent_id IS NULL
    UNION ALL
    SELECT n.server_id, n.node_id, e.depth + 1, e.browse_path || '/' || n.name
    FROM entered e JOIN nodes n ON n.server_id = e.server_id AND n.parent_id = e.node_id
    WHERE n.name NOT IN {BUILT_IN_TYPES}
      AND (n.node_class = 'Variable'
           OR n.type_definition = 'FolderType' AND n.name NOT IN ('Views', 'Types', 'Server', 'AccessLevels')
           OR n.type_definition = 'BaseObjectType' AND n.name NOT IN ('Views', 'Types', 'Server'))
)
SELECT server_id, node_id, parent_id, depth, browse_path
FROM entered JOIN nodes USING (server_id, node_id)
WHERE depth > 0 AND node_class = 'Variable' AND type_definition = 'BaseDataVariableType'
  AND data_type_id BETWEEN 1 AND 11 AND list_has_all(coalesce(user_access, []), coalesce(node_access, []))
"""

_ANCESTRY_CTE = """
ancestry AS (
    SELECT server_id, node_id, parent_id AS ancestor_id FROM opcua_nodes
    UNION
    SELECT a.server_id, a.node_id, n.parent_id
    FROM ancestry a JOIN opcua_nodes n ON n.server_id = a.server_id AND n.node_id = a.ancestor_id
)"""

UNREACHABLE_NODES = f"""
WITH RECURSIVE {_ANCESTRY_CTE},
looping AS (SELECT server_id, node_id AS ancestor_id FROM ancestry WHERE node_id = ancestor_id)
SELECT a.server_id, a.node_id, 'orphan' AS fault, a.ancestor_id AS cause_id
FROM ancestry a ANTI JOIN opcua_nodes n ON n.server_id = a.server_id AND n.node_id = a.ancestor_id
WHERE a.ancestor_id IS NOT NULL
UNION ALL
SELECT server_id, node_id,
       CASE WHEN bool_or(node_id = ancestor_id) THEN 'in_loop' ELSE 'below_loop' END, min(ancestor_id)
FROM ancestry JOIN looping USING (server_id, ancestor_id)
GROUP BY server_id, node_id
"""

SUBTREE_TOTALS = f"""
WITH RECURSIVE {_ANCESTRY_CTE},
rooted AS (
    SELECT server_id, node_id, count(ancestor_id)::INTEGER AS depth
    FROM ancestry
    GROUP BY ALL
    HAVING bool_or(ancestor_id IS NULL)
),
members AS (
    SELECT server_id, coalesce(ancestor_id, node_id) AS top_id, node_id
    FROM ancestry SEMI JOIN rooted USING (server_id, node_id)
)
SELECT r.server_id, r.node_id, r.depth,
       count(DISTINCT n.node_id) FILTER (n.node_class = 'Variable') AS n_variables,
       count(DISTINCT c.change_id) AS n_changes, max(c.source_ts) AS last_change_ts
FROM rooted r
JOIN members m ON m.server_id = r.server_id AND m.top_id = r.node_id
JOIN opcua_nodes n ON n.server_id = m.server_id AND n.node_id = m.node_id
LEFT JOIN opcua_changes c ON c.server_id = m.server_id AND c.node_id = m.node_id
GROUP BY ALL
"""
