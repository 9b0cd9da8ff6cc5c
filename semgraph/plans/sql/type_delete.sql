WITH doomed AS (
    SELECT node_key FROM kg_nodes JOIN graph_changes USING (db_id, name)
    WHERE label = 'kg_type' AND op = 'delete_type'
),
-- include remaining_elements
SELECT * FROM remaining
