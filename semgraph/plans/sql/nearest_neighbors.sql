WITH RECURSIVE
-- include filtered_hits
SELECT request_id, rank, vector_id, score, metadata,
       CASE WHEN include_vector THEN embedding END AS embedding
FROM hits JOIN kg_vectors USING (db_id, vector_id)
