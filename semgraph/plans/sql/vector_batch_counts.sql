WITH
-- include items,
presence AS (
    SELECT seq, coalesce(lag(op != 'delete') OVER (PARTITION BY db_id, ref ORDER BY seq),
                         v.db_id IS NOT NULL) AS present
    FROM items LEFT JOIN kg_vectors v USING (db_id, vector_id) WHERE op != 'update'
)
SELECT call_id, count(*) AS items,
       count(*) FILTER (op = 'insert' AND verdict = 'ok') AS inserted,
       count(*) FILTER (op = 'upsert' AND verdict = 'ok') AS updated,
       count(*) FILTER (op != 'delete' AND verdict != 'ok') AS errors,
       count(*) FILTER (op != 'delete' AND NOT present) AS added,
       count(*) FILTER (op = 'delete' AND present) AS deleted
FROM checked LEFT JOIN presence USING (seq)
WHERE op IN ('insert', 'upsert', 'delete') GROUP BY call_id
