SELECT db_id, vector_id, embedding, metadata, payload
FROM kg_vectors ANTI JOIN (
    SELECT db_id, lower(vector_id) AS vector_id FROM vector_changes WHERE op = 'delete'
) USING (db_id, vector_id)
