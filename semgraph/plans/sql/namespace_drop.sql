WITH sizes AS (
    SELECT db_id, drop_asked_at IS NOT NULL AS dropped,
           (SELECT count(*) FROM kg_nodes t WHERE t.db_id = s.db_id) AS nodes,
           (SELECT count(*) FROM kg_edges t WHERE t.db_id = s.db_id) AS edges,
           (SELECT count(*) FROM kg_vectors t WHERE t.db_id = s.db_id) AS vectors
    FROM kg_spaces s
)
SELECT db_id, dropped, if(dropped, nodes, 0) AS nodes_removed, if(dropped, edges, 0) AS edges_removed,
       if(dropped, vectors, 0) AS vectors_removed, nodes - nodes_removed AS nodes_left,
       edges - edges_removed AS edges_left, vectors - vectors_removed AS vectors_left
FROM sizes
