SELECT DISTINCT ON (request_id) request_id, edge_key, src, dst, label,
       CASE WHEN edge_key IS NOT NULL THEN list_sort(coalesce(props, [])) END AS props
FROM graph_requests LEFT JOIN kg_edges USING (db_id, rel_id)
WHERE op = 'get_relationship' ORDER BY edge_key
