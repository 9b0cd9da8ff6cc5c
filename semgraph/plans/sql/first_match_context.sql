WITH RECURSIVE
-- include searches,
-- include graph,
candidates AS NOT MATERIALIZED (
    SELECT request_id, db_id, 5 AS k, query_vector AS query, vector_id, embedding
    FROM searches JOIN nonzero USING (db_id) WHERE op = 'nearest' AND usable
),
-- include ranking,
asks AS (
    SELECT h.*, role, count(*) OVER request::INT AS matches,
           vector_id AS entity_id, '' AS relation, 1 AS depth
    FROM hits h JOIN people p ON p.db_id = h.db_id AND person_id = vector_id AND region = 'north'
    WINDOW request AS (PARTITION BY request_id)
    QUALIFY rank = min(rank) OVER request
),
-- include reached
SELECT request_id, matches, vector_id, score, role, coalesce(node_keys, []) AS neighbor_keys
FROM asks LEFT JOIN neighborhoods USING (db_id, entity_id)
