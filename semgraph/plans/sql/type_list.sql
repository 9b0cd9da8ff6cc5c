SELECT node_key, db_id, name, (
    SELECT count(DISTINCT src) FROM kg_edges e JOIN kg_nodes n ON n.node_key = src
    WHERE dst = t.node_key AND e.label = 'HAS_TYPE' AND n.label = 'Entity'
) AS members
FROM kg_nodes t WHERE label = 'kg_type'
