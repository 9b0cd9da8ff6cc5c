WITH RECURSIVE
-- include graph,
asks AS (
    SELECT DISTINCT request_id, db_id, entity_id, coalesce(relation, '') AS relation,
           coalesce(depth, 1) AS depth
    FROM graph_requests WHERE op = 'neighbors' AND coalesce(depth, 1) BETWEEN 1 AND 5
),
-- include reached
SELECT request_id, node_key, reached_id AS entity_id, name, hops
FROM asks JOIN reached USING (db_id, entity_id, relation, depth) JOIN kg_nodes USING (node_key)
