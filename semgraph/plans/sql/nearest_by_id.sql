WITH RECURSIVE
-- include anchors,
-- include containment,
candidates AS NOT MATERIALIZED (
    SELECT request_id, db_id, k, include_vector, query, vector_id, embedding
    FROM anchors JOIN nonzero USING (db_id)
    LEFT JOIN passing USING (db_id, metadata_filter, vector_id)
    WHERE vector_id != anchor_id AND (metadata_filter IS NULL OR passing.db_id IS NOT NULL)
),
-- include ranking
SELECT request_id, rank, vector_id, score, metadata,
       CASE WHEN include_vector THEN embedding END AS embedding
FROM hits JOIN kg_vectors USING (db_id, vector_id)
