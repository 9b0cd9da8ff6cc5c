WITH
-- include items,
winners AS (SELECT DISTINCT ON (db_id, ref) * FROM items WHERE op = 'insert' ORDER BY seq)
SELECT db_id, ref, vector_id, embedding, metadata, '{}' AS payload, seq AS last_seq
FROM winners ANTI JOIN kg_vectors USING (db_id, vector_id)
UNION ALL
SELECT db_id, vector_id, vector_id, embedding, metadata, payload, NULL FROM kg_vectors
