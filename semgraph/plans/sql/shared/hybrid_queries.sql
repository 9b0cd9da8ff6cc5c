-- include searches,
-- include graph,
queries AS (
    SELECT request_id, s.db_id, k, include_vector, coalesce(query_vector, embedding) AS query,
           coalesce(join_table, '') AS join_table, coalesce(conditions, []) AS conditions,
           coalesce(include_neighbors, true) AS include_neighbors,
           coalesce(depth, 1) AS depth, coalesce(relation, '') AS relation
    FROM searches s LEFT JOIN nonzero v ON v.db_id = s.db_id AND vector_id = lower(source_id)
    WHERE op = 'hybrid' AND coalesce(usable, embedding IS NOT NULL)
      AND coalesce(depth, 1) BETWEEN 1 AND 5
),
offered AS NOT MATERIALIZED (
    SELECT q.* EXCLUDE (conditions), vector_id, embedding, region, role,
           join_table = '' OR (person_id IS NOT NULL AND len(conditions) = len(list_filter(
               conditions,
               lambda c: c.value = CASE c.key WHEN 'region' THEN region WHEN 'role' THEN role END
           ))) AS compliant
    FROM queries q JOIN nonzero USING (db_id)
    LEFT JOIN (SELECT *, 'people' AS source FROM people) p
        ON p.db_id = q.db_id AND person_id = vector_id AND source = join_table
)
