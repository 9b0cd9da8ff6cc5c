WITH
-- include graph_calls,
-- include items,
made AS (
    SELECT seq, db_id, entity_id, name FROM calls
    WHERE op = 'create_entity' AND entity_id IS NOT NULL AND name IS NOT NULL
),
typed AS (
    SELECT e.seq, list(DISTINCT c.name ORDER BY c.name) AS types
    FROM calls c JOIN made e USING (db_id, entity_id)
    JOIN calls t ON t.db_id = c.db_id AND t.name = c.name AND t.op = 'create_type'
    WHERE c.op = 'assign_type' AND c.seq > greatest(e.seq, t.seq) GROUP BY e.seq
),
linked AS (
    SELECT unnest([a.seq, b.seq]) AS seq, unnest([b.seq, a.seq]) AS other
    FROM calls c JOIN made a USING (db_id, entity_id)
    JOIN made b ON b.db_id = c.db_id AND b.entity_id = target_id
    WHERE op = 'create_relationship' AND relation != '' AND c.seq > greatest(a.seq, b.seq)
),
loaded AS (
    SELECT db_id, vector_id, arg_max(embedding, seq) AS latest
    FROM items WHERE op = 'upsert' AND clean_id IS NOT NULL GROUP BY ALL
    HAVING list_max(latest) != 0 OR list_min(latest) != 0
),
candidates AS NOT MATERIALIZED (
    SELECT seq AS request_id, 2 AS k, own.latest AS query, v.vector_id, v.latest AS embedding
    FROM made JOIN loaded own ON own.db_id = made.db_id AND own.vector_id = entity_id
    JOIN loaded v ON v.db_id = made.db_id AND v.vector_id != entity_id
),
-- include ranking
SELECT made.*, coalesce(types, []) AS types,
       (SELECT count(DISTINCT other) FROM linked WHERE linked.seq = made.seq) AS neighbors,
       coalesce((SELECT list(vector_id ORDER BY rank) FROM hits WHERE request_id = made.seq), [])
           AS nearest_ids
FROM made LEFT JOIN typed USING (seq)
