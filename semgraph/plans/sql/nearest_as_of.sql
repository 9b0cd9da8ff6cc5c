WITH
-- include searches,
-- include items,
writes AS (
    SELECT db_id, vector_id, NULL::BIGINT AS seq, NULL::TIMESTAMPTZ AS written_at, embedding
    FROM kg_vectors
    UNION ALL
    SELECT db_id, clean_id, seq, sent_at, CASE WHEN op = 'upsert' THEN embedding END
    FROM items WHERE op IN ('upsert', 'delete') AND clean_id IS NOT NULL
),
seen AS (
    SELECT request_id, db_id, vector_id, seq AS version_seq
    FROM searches JOIN writes USING (db_id)
    WHERE op = 'nearest' AND usable AND (seq IS NULL OR written_at < sent_at)
    QUALIFY row_number() OVER (
        PARTITION BY request_id, vector_id ORDER BY written_at DESC NULLS LAST, seq DESC) = 1
),
candidates AS NOT MATERIALIZED (
    SELECT request_id, k, query_vector AS query, vector_id, embedding, version_seq
    FROM seen JOIN writes USING (db_id, vector_id) JOIN searches USING (request_id)
    WHERE seq IS NOT DISTINCT FROM version_seq
      AND (list_max(embedding) != 0 OR list_min(embedding) != 0)
),
-- include ranking
SELECT request_id, rank, vector_id, score, version_seq FROM hits
