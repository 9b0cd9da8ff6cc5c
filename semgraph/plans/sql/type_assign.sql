WITH links AS (SELECT * FROM kg_edges WHERE label = 'HAS_TYPE'),
wanted AS (
    SELECT 'c' || min(seq) AS edge_ref, e.node_key AS src, t.node_key AS dst, c.db_id
    FROM graph_changes c
    JOIN kg_nodes e ON e.db_id = c.db_id AND e.entity_id = c.entity_id AND e.label = 'Entity'
    JOIN kg_nodes t ON t.db_id = c.db_id AND t.name = c.name AND t.label = 'kg_type'
    WHERE op = 'assign_type' GROUP BY 2, 3, 4
)
SELECT * FROM wanted ANTI JOIN links USING (src, dst)
UNION ALL
SELECT edge_key::VARCHAR, src, dst, db_id FROM links
