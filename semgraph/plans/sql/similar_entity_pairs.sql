WITH
-- include graph,
links AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS size
    FROM (SELECT src, dst, db_id FROM entity_edges UNION SELECT dst, src, db_id FROM entity_edges)
)
SELECT a.src AS a_key, b.src AS b_key, a.db_id, count(*) AS shared,
       shared / (a.size + b.size - shared) AS similarity
FROM links a JOIN links b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.db_id, a.size, b.size HAVING shared >= 2 AND similarity >= 0.5
