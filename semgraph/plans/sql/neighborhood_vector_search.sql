WITH RECURSIVE
-- include anchors,
-- include graph,
asks AS (SELECT db_id, anchor_id AS entity_id, 'WORKS_WITH' AS relation, 2 AS depth FROM anchors),
-- include reached,
circle AS (
    SELECT db_id, entity_id AS anchor_id, reached_id AS vector_id, min(hops) AS hops
    FROM reached WHERE reached_id != entity_id GROUP BY ALL
),
candidates AS NOT MATERIALIZED (
    SELECT request_id, k, query, vector_id, embedding, hops
    FROM anchors JOIN circle USING (db_id, anchor_id) JOIN nonzero USING (db_id, vector_id)
),
-- include ranking
SELECT request_id, rank, vector_id, score, hops FROM hits
