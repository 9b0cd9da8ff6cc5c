SELECT db_id, (SELECT count(*) FROM kg_nodes n WHERE n.db_id = s.db_id) AS nodes,
       count(src) AS edges, count(*) FILTER (src = dst) AS self_loops,
       2 * edges - self_loops AS relationships
FROM kg_spaces s LEFT JOIN kg_edges USING (db_id) GROUP BY db_id
