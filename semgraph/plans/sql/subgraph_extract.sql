WITH RECURSIVE
-- include graph,
walks AS (
    SELECT request_id, coalesce(depth, 2) AS depth, coalesce(include_types, true) AS with_types,
           node_key, 0 AS hops
    FROM graph_requests JOIN entities USING (db_id, entity_id)
    WHERE op = 'subgraph' AND coalesce(depth, 2) BETWEEN 1 AND 5
    UNION
    SELECT request_id, depth, with_types, there, hops + 1
    FROM walks JOIN steps ON here = node_key WHERE hops < depth
)
SELECT request_id, 'node' AS kind, node_key AS element_key, label, min(hops) AS distance
FROM walks JOIN kg_nodes USING (node_key) WHERE with_types OR label != 'kg_type' GROUP BY ALL
UNION ALL
SELECT request_id, 'edge', edge_key, s.label, min(hops) + 1
FROM walks w JOIN steps s ON here = w.node_key
JOIN kg_nodes a ON a.node_key = here JOIN kg_nodes b ON b.node_key = there
WHERE hops < depth AND (with_types OR 'kg_type' NOT IN (a.label, b.label)) GROUP BY ALL
