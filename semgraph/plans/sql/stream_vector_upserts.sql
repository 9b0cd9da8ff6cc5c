WITH
-- include items
SELECT DISTINCT ON (db_id, ref) db_id, ref, vector_id, embedding, metadata, seq
FROM items WHERE op = 'upsert' ORDER BY seq DESC
