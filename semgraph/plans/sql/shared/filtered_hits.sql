-- include searches,
-- include containment,
candidates AS NOT MATERIALIZED (
    SELECT request_id, db_id, k, include_vector, query_vector AS query, vector_id, embedding
    FROM searches JOIN nonzero USING (db_id)
    LEFT JOIN passing USING (db_id, metadata_filter, vector_id)
    WHERE op = 'nearest' AND usable AND (metadata_filter IS NULL OR passing.db_id IS NOT NULL)
),
-- include ranking
