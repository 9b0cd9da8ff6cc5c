WITH
-- include replies,
winners AS (
    SELECT db_id, lower(vector_id) AS vector_id, arg_max(embedding, text_id) AS new_embedding,
           max(text_id) AS text_id
    FROM embedded SEMI JOIN kg_spaces USING (db_id)
    WHERE op = 'store' AND embedding IS NOT NULL
      AND regexp_full_match(vector_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    GROUP BY 1, 2
)
SELECT db_id, vector_id, coalesce(new_embedding, embedding) AS embedding,
       CASE WHEN v.embedding IS NULL THEN '{}' ELSE metadata END AS metadata, text_id
FROM kg_vectors v FULL JOIN winners USING (db_id, vector_id)
