WITH RECURSIVE
-- include hybrid_queries,
candidates AS NOT MATERIALIZED (SELECT * FROM offered),
-- include hybrid_answers
SELECT request_id, rank, vector_id, score, neighbor_keys FROM answers
