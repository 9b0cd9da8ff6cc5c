WITH invocations AS (
    SELECT DISTINCT call_id, 0 AS position, tool,
           CASE WHEN arguments IS NULL THEN '{}' WHEN json_valid(arguments) THEN arguments END AS given
    FROM tool_calls
),
-- include tool_checks
SELECT call_id, tool, verdict, CASE WHEN verdict = 'missing_argument' THEN absent END AS missing_key
FROM verdicts
