entities AS (SELECT * FROM kg_nodes WHERE label = 'Entity'),
entity_edges AS (
    SELECT * FROM kg_edges
    WHERE src IN (SELECT node_key FROM entities) AND dst IN (SELECT node_key FROM entities)
),
steps AS (
    SELECT edge_key, label, src AS here, dst AS there, true AS forward FROM kg_edges
    UNION ALL
    SELECT edge_key, label, dst, src, false FROM kg_edges WHERE src != dst
)
