WITH RECURSIVE
-- include graph,
links AS (SELECT src, dst FROM entity_edges UNION SELECT dst, src FROM entity_edges),
spreading AS (
    SELECT node_key, node_key AS origin FROM entities
    UNION
    SELECT dst, min(origin) FROM spreading JOIN links ON src = node_key WHERE origin < dst GROUP BY dst
)
SELECT node_key, db_id, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size
FROM spreading JOIN entities USING (node_key) GROUP BY node_key, db_id
