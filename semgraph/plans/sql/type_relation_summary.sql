WITH
-- include graph,
typed AS (
    SELECT DISTINCT src AS member, name FROM kg_edges e JOIN kg_nodes t ON node_key = dst
    WHERE e.label = 'HAS_TYPE' AND t.label = 'kg_type' AND name IS NOT NULL
)
SELECT db_id, coalesce(a.name, '(untyped)') AS src_type, label,
       coalesce(b.name, '(untyped)') AS dst_type,
       count(*) AS edges, count(DISTINCT src) AS sources, count(DISTINCT dst) AS targets
FROM entity_edges LEFT JOIN typed a ON a.member = src LEFT JOIN typed b ON b.member = dst
GROUP BY ALL
