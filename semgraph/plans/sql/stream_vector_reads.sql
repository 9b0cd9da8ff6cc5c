WITH stored AS (
    SELECT *, embedding::DOUBLE[] AS v, list_max(embedding) = 0 AND list_min(embedding) = 0 AS zero
    FROM kg_vectors
)
SELECT request_id, op, a.v IS NOT NULL AND (op = 'get' OR b.v IS NOT NULL) AS found,
       CASE WHEN op = 'get' THEN a.metadata END AS metadata,
       CASE WHEN op = 'get' AND include_vector THEN a.embedding END AS embedding,
       CASE WHEN op = 'get' OR NOT found THEN NULL WHEN a.zero OR b.zero THEN 0
            ELSE round(list_cosine_similarity(a.v, b.v), 6) + 0 END AS similarity
FROM (SELECT DISTINCT ON (request_id) * FROM search_requests WHERE op IN ('get', 'cosine')) r
LEFT JOIN stored a ON a.db_id = r.db_id AND a.vector_id = lower(source_id)
LEFT JOIN stored b ON b.db_id = r.db_id AND b.vector_id = lower(other_id)
