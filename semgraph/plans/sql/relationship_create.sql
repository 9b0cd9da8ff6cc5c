WITH
-- include graph
SELECT edge_key::VARCHAR AS edge_ref, src, dst, db_id, label, rel_id,
       list_sort(coalesce(props, [])) AS props
FROM kg_edges
UNION ALL
SELECT DISTINCT 'c' || seq, a.node_key, b.node_key, c.db_id, relation, rel_id,
       list_sort(list_filter(coalesce(props, []), lambda p: p.value IS NOT NULL))
FROM graph_changes c
JOIN entities a ON a.db_id = c.db_id AND a.entity_id = c.entity_id
JOIN entities b ON b.db_id = c.db_id AND b.entity_id = target_id
WHERE op = 'create_relationship' AND relation != ''
