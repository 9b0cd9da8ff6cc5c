WITH
-- include graph_calls,
vertices AS (
    SELECT node_key::VARCHAR AS ref, db_id, entity_id, NULL::BIGINT AS born
    FROM kg_nodes WHERE label = 'Entity'
    UNION ALL
    SELECT 'c' || seq, db_id, entity_id, seq FROM calls WHERE op = 'create_entity' AND name IS NOT NULL
)
SELECT seq, a.ref AS src_ref, b.ref AS dst_ref, c.db_id, relation AS label, rel_id
FROM calls c
JOIN vertices a ON a.db_id = c.db_id AND a.entity_id = c.entity_id
JOIN vertices b ON b.db_id = c.db_id AND b.entity_id = target_id
WHERE op = 'create_relationship' AND relation != '' AND coalesce(greatest(a.born, b.born) < seq, true)
