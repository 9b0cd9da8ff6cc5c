WITH RECURSIVE
-- include anchors,
-- include graph,
candidates AS NOT MATERIALIZED (
    SELECT request_id, db_id, k, anchor_id, query, vector_id, embedding
    FROM anchors JOIN nonzero USING (db_id) WHERE vector_id != anchor_id
),
-- include ranking,
asks AS (
    SELECT db_id, unnest([anchor_id, vector_id]) AS entity_id, '' AS relation, 1 AS depth FROM hits
),
-- include reached,
scored AS (
    SELECT request_id, vector_id, score, rank AS vector_rank,
           coalesce(len(list_intersect(a.members, b.members))
                    / list_unique(a.members || b.members), 0) AS overlap
    FROM hits h
    LEFT JOIN neighborhoods a ON a.db_id = h.db_id AND a.entity_id = anchor_id
    LEFT JOIN neighborhoods b ON b.db_id = h.db_id AND b.entity_id = vector_id
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY overlap DESC, vector_rank)::INT AS rank
FROM scored
