WITH
-- include graph,
jobs AS (SELECT DISTINCT src, dst FROM entity_edges WHERE label = 'WORKS_FOR' AND src != dst)
SELECT a.src AS a_key, b.src AS b_key, node_key AS firm_key, w.db_id, name AS firm_name,
       count(*) AS links
FROM entity_edges w
JOIN jobs a ON a.src = least(w.src, w.dst)
JOIN jobs b ON b.src = greatest(w.src, w.dst) AND b.dst = a.dst
JOIN entities ON node_key = a.dst
WHERE w.label = 'WORKS_WITH' AND w.src != w.dst GROUP BY ALL
