WITH placed AS (
    SELECT *, CASE WHEN label = 'Entity' AND entity_id IS NOT NULL
                   THEN min(node_key) OVER (PARTITION BY db_id, label, entity_id)
                   ELSE node_key END AS survivor
    FROM kg_nodes
)
SELECT 'node' AS kind, survivor AS element_key, db_id, label, entity_id,
       arg_min(name, node_key) AS name, arg_min(description, node_key) AS description,
       arg_min(entity_type, node_key) AS entity_type,
       NULL::BIGINT AS src, NULL::BIGINT AS dst, NULL::VARCHAR AS rel_id, count(*) AS copies
FROM placed GROUP BY survivor, db_id, label, entity_id
UNION ALL
SELECT 'edge', min(edge_key), e.db_id, e.label, NULL, NULL, NULL, NULL, a.survivor, b.survivor,
       rel_id, count(*)
FROM kg_edges e JOIN placed a ON a.node_key = e.src JOIN placed b ON b.node_key = e.dst
GROUP BY e.db_id, e.label, a.survivor, b.survivor, rel_id, list_sort(coalesce(props, []))
