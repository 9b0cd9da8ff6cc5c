WITH ends AS (
    SELECT node_key, embedding::DOUBLE[] AS v,
           list_max(embedding) = 0 AND list_min(embedding) = 0 AS zero
    FROM kg_nodes n LEFT JOIN kg_vectors v ON v.db_id = n.db_id AND vector_id = entity_id
    WHERE label = 'Entity'
)
SELECT edge_key, db_id, label,
       CASE WHEN a.v IS NULL OR b.v IS NULL THEN NULL WHEN a.zero OR b.zero THEN 0
            ELSE round(list_cosine_similarity(a.v, b.v), 6) + 0 END AS similarity
FROM kg_edges JOIN ends a ON a.node_key = src JOIN ends b ON b.node_key = dst
