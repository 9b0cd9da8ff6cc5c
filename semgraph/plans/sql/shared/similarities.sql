-- include graph,
pairs AS (
    SELECT DISTINCT request_id, db_id, entity_id, other_id, coalesce(depth, 2) AS depth
    FROM graph_requests WHERE op = 'similarity' AND coalesce(depth, 2) BETWEEN 1 AND 5
),
asks AS (SELECT db_id, unnest([entity_id, other_id]) AS entity_id, '' AS relation, depth FROM pairs),
-- include reached,
similarities AS (
    SELECT request_id, coalesce(len(a.members), 0) AS size_a, coalesce(len(b.members), 0) AS size_b,
           coalesce(len(list_intersect(a.members, b.members)), 0) AS shared,
           shared / greatest(size_a + size_b - shared, 1) AS similarity
    FROM pairs p
    LEFT JOIN neighborhoods a ON a.db_id = p.db_id AND a.depth = p.depth
        AND a.entity_id = p.entity_id
    LEFT JOIN neighborhoods b ON b.db_id = p.db_id AND b.depth = p.depth
        AND b.entity_id = other_id
)
