SELECT request_id, name, min(node_key) AS node_key
FROM graph_requests LEFT JOIN (FROM kg_nodes WHERE label = 'kg_type') USING (db_id, name)
WHERE op = 'get_type' GROUP BY ALL
