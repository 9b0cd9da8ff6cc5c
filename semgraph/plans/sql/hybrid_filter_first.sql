WITH RECURSIVE
-- include hybrid_queries,
candidates AS NOT MATERIALIZED (SELECT * FROM offered WHERE compliant),
-- include hybrid_answers
SELECT request_id, rank, vector_id, score, region, role, neighbor_keys FROM answers
