-- Gives passing(db_id, metadata_filter, vector_id), deciding containment from the leaves up.
filters AS (SELECT DISTINCT db_id, metadata_filter AS text FROM search_requests),
described AS (SELECT db_id, vector_id, coalesce(metadata, '{}') AS text FROM kg_vectors),
texts AS MATERIALIZED (
    SELECT text, row_number() OVER () AS doc
    FROM (SELECT text FROM filters UNION SELECT text FROM described)
),
tests AS MATERIALIZED (
    SELECT db_id, f.text AS metadata_filter, vector_id, f.doc AS wanted, d.doc AS stored
    FROM (FROM filters JOIN texts USING (text)) f
    JOIN (FROM described JOIN texts USING (text)) d USING (db_id)
),
json_nodes AS MATERIALIZED (
    SELECT doc, tree.id, tree.parent,
           CASE WHEN tree.fullkey LIKE '%]' THEN '[]' ELSE to_json(tree.key)::VARCHAR END ||
           CASE WHEN tree.type IN ('OBJECT', 'ARRAY', 'NULL') THEN tree.type
                WHEN tree.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN tree.value::DOUBLE::VARCHAR
                ELSE tree.value::VARCHAR END AS token
    FROM texts, json_tree(text) AS tree
    QUALIFY tree.id = max(tree.id) OVER (PARTITION BY doc, tree.parent, tree.key)
),
aligned AS (
    SELECT DISTINCT wanted, stored, 0 AS level, f.id AS f, d.id AS d,
           f.parent AS f_parent, d.parent AS d_parent
    FROM tests
    JOIN json_nodes f ON f.doc = wanted AND f.parent IS NULL
    JOIN json_nodes d ON d.doc = stored AND d.parent IS NULL
    UNION ALL
    SELECT wanted, stored, level + 1, child, n.id, f, d
    FROM (
        SELECT DISTINCT wanted, stored, level, f, d, id AS child, token
        FROM aligned JOIN json_nodes ON doc = wanted AND parent = f
    ) sought
    JOIN json_nodes n ON doc = stored AND parent = d AND n.token = sought.token
),
arity AS (SELECT doc AS wanted, parent AS f, count(*) AS parts FROM json_nodes GROUP BY ALL),
held(level, wanted, stored, f, f_parent, d_parent) AS (
    SELECT max(level) + 1, NULL::BIGINT, NULL::BIGINT, NULL::UBIGINT, NULL::UBIGINT, NULL::UBIGINT
    FROM aligned
    UNION ALL (
        SELECT level, wanted, stored, f, f_parent, d_parent
        FROM aligned
        LEFT JOIN arity USING (wanted, f)
        LEFT JOIN (
            SELECT wanted, stored, f_parent AS f, d_parent AS d, count(DISTINCT held.f) AS met
            FROM held GROUP BY 1, 2, 3, 4
        ) USING (wanted, stored, f, d)
        WHERE level = (SELECT min(level) - 1 FROM held) AND parts IS NOT DISTINCT FROM met
        UNION ALL
        SELECT min(level) - 1, NULL, NULL, NULL, NULL, NULL FROM held HAVING min(level) > 1
    )
),
passing AS MATERIALIZED (
    SELECT db_id, metadata_filter, vector_id FROM tests JOIN held USING (wanted, stored) WHERE level = 0
)
