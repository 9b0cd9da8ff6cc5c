WITH stored AS (
    SELECT db_id, vector_id, embedding::DOUBLE[] AS v,
           list_max(embedding) = 0 AND list_min(embedding) = 0 AS zero
    FROM kg_vectors
)
SELECT request_id,
       CASE WHEN a.v IS NULL OR b.v IS NULL THEN NULL WHEN a.zero OR b.zero THEN 0
            ELSE round(list_cosine_similarity(a.v, b.v), 6) + 0 END AS similarity
FROM (SELECT DISTINCT ON (request_id) * FROM search_requests WHERE op = 'cosine') r
LEFT JOIN stored a ON a.db_id = r.db_id AND a.vector_id = lower(source_id)
LEFT JOIN stored b ON b.db_id = r.db_id AND b.vector_id = lower(other_id)
