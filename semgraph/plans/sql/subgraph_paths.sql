WITH RECURSIVE
-- include graph,
asks AS (
    SELECT DISTINCT request_id, db_id, entity_id, coalesce(depth, 2) AS depth, 'both' AS direction,
           []::VARCHAR[] AS relations, include_types
    FROM graph_requests WHERE op = 'subgraph'
),
-- include trails
SELECT request_id, array_to_string(nodes, ',') AS node_path, array_to_string(edges, ',') AS edge_path,
       len(edges)::INT AS hops
FROM trails WHERE len(edges) > 0
