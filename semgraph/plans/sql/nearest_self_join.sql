WITH usable AS (
    SELECT * FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
candidates AS NOT MATERIALIZED (
    SELECT a.vec_id AS request_id, 10 AS k, a.embedding AS query, b.vec_id AS vector_id, b.embedding
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id
),
-- include ranking
SELECT request_id AS vec_id, rank, vector_id AS neighbor_id, score FROM hits
