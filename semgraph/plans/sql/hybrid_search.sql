WITH RECURSIVE
-- include hybrid_queries,
candidates AS NOT MATERIALIZED (SELECT * FROM offered),
-- include hybrid_answers
SELECT request_id, rank, vector_id, score, metadata, region, role,
       CASE WHEN include_vector THEN embedding END AS embedding, neighbor_keys
FROM answers JOIN kg_vectors USING (db_id, vector_id)
