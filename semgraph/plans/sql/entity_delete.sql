WITH doomed AS (
    SELECT node_key FROM kg_nodes JOIN graph_changes USING (db_id, entity_id)
    WHERE label = 'Entity' AND op = 'delete_entity'
),
-- include remaining_elements
SELECT * FROM remaining
