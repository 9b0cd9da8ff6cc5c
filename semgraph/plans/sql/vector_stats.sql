SELECT db_id, count(norm) AS vectors, count(*) FILTER (norm = 0) AS zero_vectors,
       min(norm) AS min_norm, avg(norm) AS avg_norm, max(norm) AS max_norm
FROM kg_spaces LEFT JOIN (
    SELECT db_id, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
    FROM kg_vectors
) USING (db_id)
GROUP BY db_id
