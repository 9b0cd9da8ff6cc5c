-- Reads candidates(request_id, k, query, vector_id, embedding, ...).
hits AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score, vector_id)::INT AS rank
    FROM (
        SELECT * EXCLUDE (query, embedding),
               abs(round(list_cosine_distance(query::DOUBLE[], embedding::DOUBLE[]), 6)) AS score
        FROM candidates
    )
    QUALIFY rank <= k
)
