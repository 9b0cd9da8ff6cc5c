checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(vector_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                THEN lower(vector_id) END AS clean_id,
           CASE WHEN db_id NOT IN (SELECT db_id FROM kg_spaces) THEN 'unknown_namespace'
                WHEN embedding IS NULL THEN 'null_vector'
                WHEN len(embedding) != 768 THEN 'bad_dim'
                WHEN list_count(embedding) != 768 THEN 'null_element'
                WHEN len(list_filter(embedding, lambda x: isfinite(x))) != 768 THEN 'non_finite'
                WHEN vector_id != '' AND clean_id IS NULL THEN 'bad_id'
                ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT ON (seq) * FROM vector_changes)
),
items AS (
    SELECT seq, call_id, op, db_id, clean_id, coalesce(clean_id, seq::VARCHAR) AS ref,
           coalesce(clean_id, regexp_replace(
               md5('semgraph/' || db_id || '/' || seq),
               '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5')) AS vector_id,
           embedding, coalesce(metadata, CASE WHEN op != 'update' THEN '{}' END) AS metadata, sent_at
    FROM checked
    WHERE CASE WHEN op IN ('upsert', 'insert') THEN verdict = 'ok'
               WHEN op = 'update' THEN verdict IN ('ok', 'null_vector') AND clean_id IS NOT NULL
               WHEN op = 'delete' THEN clean_id IS NOT NULL END
)
