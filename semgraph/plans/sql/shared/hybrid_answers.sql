-- include ranking,
asks AS (SELECT *, vector_id AS entity_id FROM hits WHERE compliant),
-- include reached,
answers AS (
    SELECT asks.*, CASE WHEN include_neighbors THEN coalesce(node_keys, []) END AS neighbor_keys
    FROM asks LEFT JOIN neighborhoods USING (db_id, entity_id, relation, depth)
)
