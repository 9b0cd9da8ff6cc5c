WITH
-- include graph
SELECT node_key, db_id, label,
       (SELECT count(*) FROM kg_edges WHERE src = n.node_key) AS out_degree,
       (SELECT count(*) FROM kg_edges WHERE dst = n.node_key) AS in_degree,
       (SELECT count(DISTINCT there) FROM steps JOIN entities e ON e.node_key = there
        WHERE here = n.node_key) AS entity_neighbors
FROM kg_nodes n
