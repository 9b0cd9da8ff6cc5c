-- Reads invocations(call_id, position, tool, given), in which given is JSON or null if malformed.
tools(tool, required) AS (VALUES
    ('create_db', []),
    ('delete_db', ['db_id']),
    ('graph_create_entity', ['db_id', 'id', 'name']),
    ('graph_create_relationship', ['db_id', 'source_id', 'target_id', 'relation']),
    ('graph_get_entity', ['db_id', 'id']),
    ('graph_neighbors', ['db_id', 'entity_id']),
    ('graph_similarity', ['db_id', 'entity_a', 'entity_b']),
    ('vector_add', ['db_id', 'id', 'vector']),
    ('vector_get', ['db_id', 'id']),
    ('vector_nearest_neighbors', ['db_id', 'vector']),
    ('vector_query_by_id', ['db_id', 'id']),
    ('cross_join_query', ['db_id']),
    ('vector_batch_add', ['db_id', 'items']),
    ('vector_batch_delete', ['db_id', 'ids']),
    ('batch', ['operations'])
),
without_repeats AS (
    SELECT * EXCLUDE (given), CASE WHEN json_type(given) = 'OBJECT' THEN coalesce((
        SELECT json_group_object(key, value)
        FROM (SELECT key, arg_max(value, id) AS value FROM json_each(given) GROUP BY key)
        WHERE key IS NOT NULL
    ), '{}') END AS given
    FROM invocations
),
verdicts AS (
    SELECT *,
           list_filter(
               required, lambda name: coalesce(json_type(given, '$.' || name), 'NULL') = 'NULL'
           )[1] AS absent,
           CASE WHEN required IS NULL THEN 'unknown_tool'
                WHEN json_type(given) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN absent IS NOT NULL THEN 'missing_argument'
                WHEN 'db_id' IN required AND (json_type(given, '$.db_id') != 'VARCHAR'
                     OR (given ->> 'db_id') NOT IN (SELECT db_id FROM kg_spaces))
                THEN 'unknown_namespace'
                WHEN json_type(given, '$.vector') != 'NULL' AND NOT (
                     json_array_length(given, '$.vector') = 768
                     AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(given, '$.vector[*]')))
                THEN 'bad_vector'
                ELSE 'ok' END AS verdict
    FROM without_repeats LEFT JOIN tools USING (tool)
)
