WITH
-- include items,
winners AS (SELECT DISTINCT ON (db_id, ref) * FROM items WHERE op = 'upsert' ORDER BY seq DESC)
SELECT db_id, coalesce(ref, vector_id) AS ref, vector_id,
       coalesce(w.embedding, v.embedding) AS embedding, coalesce(w.metadata, v.metadata) AS metadata,
       CASE WHEN v.embedding IS NULL THEN '{}' ELSE payload END AS payload, seq AS last_seq
FROM kg_vectors v FULL JOIN winners w USING (db_id, vector_id)
