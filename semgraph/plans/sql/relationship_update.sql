WITH entries AS (
    SELECT edge_key, NULL::BIGINT AS seq, unnest(props) AS entry FROM kg_edges
    UNION ALL
    SELECT edge_key, seq, unnest(c.props)
    FROM kg_edges JOIN graph_changes c USING (db_id, rel_id) WHERE op = 'update_relationship'
),
merged AS (
    SELECT edge_key, list(entry ORDER BY entry.key) AS merged_props
    FROM (SELECT DISTINCT ON (edge_key, entry.key) * FROM entries ORDER BY seq DESC NULLS LAST)
    WHERE entry.value IS NOT NULL OR seq IS NULL GROUP BY edge_key
)
SELECT edge_key, db_id, src, dst, label, rel_id, coalesce(merged_props, []) AS props
FROM kg_edges LEFT JOIN merged USING (edge_key)
