SELECT DISTINCT ON (request_id) request_id, node_key, n.name, description, n.entity_type
FROM graph_requests LEFT JOIN (FROM kg_nodes WHERE label = 'Entity') n USING (db_id, entity_id)
WHERE op = 'get_entity' ORDER BY node_key
