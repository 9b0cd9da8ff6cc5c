-- Reads asks(db_id, entity_id, relation, depth). A walk that never takes its first edge again can
-- be shortened to a trail with the same ends, so walks stand in for the far more numerous trails.
walks AS (
    SELECT db_id, entity_id, relation, depth, edge_key AS first_edge, there AS node_key, 1 AS hops
    FROM (SELECT DISTINCT db_id, entity_id, relation, depth FROM asks)
    JOIN entities USING (db_id, entity_id)
    JOIN steps ON here = node_key AND relation IN ('', steps.label)
    UNION
    SELECT db_id, entity_id, relation, depth, first_edge, there, hops + 1
    FROM walks JOIN steps ON here = node_key AND relation IN ('', label) AND edge_key != first_edge
    WHERE hops < depth
),
reached AS (
    SELECT w.db_id, w.entity_id, relation, depth, node_key, e.entity_id AS reached_id,
           coalesce('id ' || e.entity_id, node_key::VARCHAR) AS member, min(hops) AS hops
    FROM walks w JOIN entities e USING (node_key) GROUP BY ALL
),
neighborhoods AS (
    SELECT db_id, entity_id, relation, depth, list(node_key ORDER BY node_key) AS node_keys,
           list(DISTINCT member) AS members
    FROM reached GROUP BY ALL
)
