WITH ids AS (
    SELECT db_id, entity_id AS id, count(*) AS vertices FROM kg_nodes
    WHERE label = 'Entity' AND entity_id IS NOT NULL GROUP BY ALL
),
stored AS (SELECT db_id, vector_id AS id FROM kg_vectors),
lacking AS (SELECT * FROM ids ANTI JOIN stored USING (db_id, id)),
findings AS (
    SELECT db_id, id, 'duplicate_entity' AS finding FROM ids WHERE vertices > 1
    UNION ALL
    SELECT db_id, id, 'entity_without_vector' FROM lacking
    UNION ALL
    SELECT db_id, id, 'case_mismatch'
    FROM lacking l SEMI JOIN stored s ON s.db_id = l.db_id AND s.id = lower(l.id)
    UNION ALL
    SELECT db_id, id, 'vector_without_entity' FROM stored ANTI JOIN ids USING (db_id, id)
    UNION ALL
    SELECT db_id, person_id, 'person_without_vector'
    FROM people p ANTI JOIN stored s ON s.db_id = p.db_id AND id = person_id
)
SELECT db_id, id, finding, coalesce(vertices, 0) AS vertices
FROM findings LEFT JOIN ids USING (db_id, id)
