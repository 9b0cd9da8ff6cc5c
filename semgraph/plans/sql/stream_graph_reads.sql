WITH RECURSIVE
-- include graph,
requests AS (
    SELECT DISTINCT request_id, op, db_id, entity_id, coalesce(relation, '') AS relation,
           coalesce(depth, CASE op WHEN 'neighbors' THEN 1 WHEN 'subgraph' THEN 2 ELSE 3 END) AS depth,
           CASE WHEN op = 'traverse' THEN direction END AS direction,
           CASE WHEN op = 'traverse' THEN relations END AS relations,
           op = 'traverse' OR coalesce(include_types, true) AS include_types
    FROM graph_requests
),
neighbors AS (
    WITH RECURSIVE
    asks AS (SELECT * FROM requests WHERE op = 'neighbors' AND depth BETWEEN 1 AND 5),
-- include reached
    SELECT request_id, [node_key] AS nodes, []::BIGINT[] AS edges, hops
    FROM asks JOIN reached USING (db_id, entity_id, relation, depth)
),
walked AS (
    WITH RECURSIVE
    asks AS (SELECT * FROM requests WHERE op IN ('traverse', 'subgraph')),
-- include trails
    SELECT request_id, nodes, edges, len(edges)::INT AS hops FROM trails WHERE len(edges) > 0
),
labelled AS (
    SELECT edges, list(label ORDER BY list_position(edges, edge_key)) AS labels
    FROM (SELECT DISTINCT edges, unnest(edges) AS edge_key FROM walked) JOIN kg_edges USING (edge_key)
    GROUP BY edges
)
SELECT request_id, array_to_string(nodes, ',') AS node_path,
       coalesce(array_to_string(edges, ','), '') AS edge_path, op, hops, labelled.labels,
       n.entity_id, name, description, entity_type
FROM (SELECT * FROM neighbors UNION ALL SELECT * FROM walked)
JOIN requests USING (request_id)
JOIN kg_nodes n ON n.node_key = nodes[-1]
LEFT JOIN labelled USING (edges)
WHERE op = 'subgraph' OR n.label = 'Entity'
