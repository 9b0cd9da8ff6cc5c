WITH
-- include replies,
-- include nonzero_vectors,
candidates AS NOT MATERIALIZED (
    SELECT text_id AS request_id, 10 AS k, e.embedding AS query, v.vector_id, v.embedding, metadata
    FROM embedded e JOIN nonzero v USING (db_id)
    WHERE op = 'search' AND (list_max(e.embedding) != 0 OR list_min(e.embedding) != 0)
),
-- include ranking
SELECT request_id AS text_id, rank, vector_id, score, metadata FROM hits
