WITH
-- include items,
latest AS (
    SELECT db_id, vector_id, arg_max(embedding, seq) AS new_embedding,
           arg_max(metadata, seq) AS new_metadata,
           max(seq) FILTER (embedding IS NOT NULL) AS embedding_seq,
           max(seq) FILTER (metadata IS NOT NULL) AS metadata_seq
    FROM items WHERE op = 'update' GROUP BY ALL
)
SELECT db_id, vector_id, coalesce(new_embedding, embedding) AS embedding,
       coalesce(new_metadata, metadata) AS metadata, payload, embedding_seq, metadata_seq
FROM kg_vectors LEFT JOIN latest USING (db_id, vector_id)
