-- Reads asks(request_id, db_id, entity_id, depth, direction, relations, include_types).
trails AS (
    SELECT request_id, node_key, [node_key] AS nodes, []::BIGINT[] AS edges
    FROM asks JOIN entities USING (db_id, entity_id) WHERE depth <= 5
    UNION ALL
    SELECT request_id, there,
           CASE WHEN n.label = 'kg_type' AND NOT include_types THEN nodes ELSE nodes || [there] END,
           edges || [edge_key]
    FROM trails t JOIN asks USING (request_id)
    JOIN steps s ON here = t.node_key JOIN kg_nodes n ON n.node_key = there
    WHERE len(edges) < depth AND NOT list_contains(edges, edge_key)
      AND (coalesce(len(relations), 0) = 0 OR list_contains(relations, s.label))
      AND (here = there OR CASE direction WHEN 'out' THEN forward WHEN 'in' THEN NOT forward
                                          ELSE true END)
)
