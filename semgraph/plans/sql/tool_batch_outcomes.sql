WITH batches AS (
    SELECT DISTINCT call_id, CASE WHEN json_valid(arguments) THEN arguments END AS body
    FROM tool_calls WHERE tool = 'batch'
),
invocations AS (
    SELECT call_id, position::INT AS position,
           (body -> 'continue_on_error')::VARCHAR IS DISTINCT FROM 'true' AS stops,
           CASE WHEN json_type(element, '$.name') = 'VARCHAR' AND (element ->> 'name') != ''
                THEN element ->> 'name' ELSE '<unknown>' END AS tool,
           CASE WHEN json_type(element, '$.arguments') = 'OBJECT' THEN element -> 'arguments'
                ELSE '{}' END AS given
    FROM batches, unnest(body -> '$.operations[*]') WITH ORDINALITY AS listed(element, position)
),
-- include tool_checks
SELECT call_id, position, tool,
       CASE WHEN position > min(position) FILTER (stops AND verdict != 'ok') OVER (PARTITION BY call_id)
            THEN 'skipped' WHEN verdict = 'ok' THEN 'run' ELSE 'error' END AS outcome
FROM verdicts
