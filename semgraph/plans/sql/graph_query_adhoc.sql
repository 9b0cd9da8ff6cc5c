WITH RECURSIVE
-- include graph,
lines AS (
    SELECT node_key AS member, node_key AS reached, []::BIGINT[] AS line
    FROM entities WHERE entity_type = 'Staffer'
    UNION ALL
    SELECT member, dst, line || [edge_key] FROM lines JOIN kg_edges ON src = reached
    WHERE label = 'REPORTS_TO' AND len(line) < 3 AND NOT list_contains(line, edge_key)
)
SELECT e.db_id, src AS manager_key, manager.name AS manager_name, dst AS firm_key,
       firm.name AS firm_name, count(DISTINCT member) AS team, max(len(line))::INT AS levels
FROM lines JOIN kg_edges e ON src = reached AND e.label = 'WORKS_FOR'
JOIN entities manager ON manager.node_key = src JOIN entities firm ON firm.node_key = dst
WHERE len(line) > 0 GROUP BY ALL ORDER BY team DESC, manager_key, firm_key
