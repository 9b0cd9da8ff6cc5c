SELECT db_id, kind, label, sum(n)::BIGINT AS n FROM (
    SELECT db_id, unnest(['vertex', 'vertex', 'edge']) AS kind,
           unnest(['Entity', 'kg_type', 'HAS_TYPE']) AS label, 0 AS n
    FROM kg_spaces
    UNION ALL SELECT db_id, 'vertex', label, 1 FROM kg_nodes
    UNION ALL SELECT db_id, 'edge', label, 1 FROM kg_edges
) GROUP BY ALL
