WITH
-- include graph_calls,
written AS (
    SELECT db_id, person_id, region, role, NULL::BIGINT AS last_seq FROM people
    UNION ALL
    SELECT db_id, lower(entity_id), map_from_entries(props)['region'],
           map_from_entries(props)['role'], seq
    FROM calls WHERE op = 'upsert_person'
      AND regexp_full_match(entity_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
)
SELECT DISTINCT ON (db_id, person_id) * FROM written ORDER BY last_seq DESC NULLS LAST
