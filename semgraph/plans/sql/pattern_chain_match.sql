WITH
-- include graph
SELECT a.edge_key AS first_edge, c.edge_key AS cite_edge, b.edge_key AS last_edge, a.db_id,
       a.src AS author_key, c.src AS report_key, c.dst AS cited_key, b.src AS cited_author_key
FROM entity_edges a JOIN entity_edges c ON c.src = a.dst JOIN entity_edges b ON b.dst = c.dst
JOIN entities ON node_key = a.src AND entity_type = 'Staffer'
WHERE a.label = 'WROTE' AND c.label = 'CITES' AND b.label = 'WROTE' AND a.edge_key != b.edge_key
