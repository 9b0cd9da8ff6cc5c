SELECT edge_key, db_id, src, dst, label, rel_id, list_sort(coalesce(props, [])) AS props
FROM kg_edges ANTI JOIN (FROM graph_changes WHERE op = 'delete_relationship') USING (db_id, rel_id)
