-- Reads doomed(node_key).
remaining AS (
    SELECT 'edge' AS kind, edge_key AS element_key, db_id, label, src, dst FROM kg_edges
    WHERE src NOT IN (FROM doomed) AND dst NOT IN (FROM doomed)
    UNION ALL
    SELECT 'node', node_key, db_id, label, NULL, NULL FROM kg_nodes ANTI JOIN doomed USING (node_key)
)
