WITH RECURSIVE
-- include graph,
asks AS (
    SELECT DISTINCT request_id, db_id, entity_id, coalesce(depth, 3) AS depth, direction, relations,
           true AS include_types
    FROM graph_requests WHERE op = 'traverse'
),
-- include trails
SELECT request_id, array_to_string(nodes, ',') AS node_path, array_to_string(edges, ',') AS edge_path,
       len(edges)::INT AS hops, entity_id AS end_id
FROM trails JOIN entities USING (node_key) WHERE len(edges) > 0
