-- include items,
-- Applies the items of each id one at a time; an absent row has a null embedding.
turns AS (SELECT *, row_number() OVER (PARTITION BY db_id, ref ORDER BY seq) AS turn FROM items),
states AS (
    SELECT db_id, coalesce(ref, vector_id) AS ref, vector_id, 0::BIGINT AS turn,
           embedding, metadata, payload
    FROM kg_vectors FULL JOIN (SELECT DISTINCT db_id, ref, vector_id FROM items) USING (db_id, vector_id)
    UNION ALL
    SELECT db_id, ref, s.vector_id, t.turn,
           CASE WHEN op = 'delete' THEN NULL
                WHEN op = 'upsert' OR (op = 'insert') = (s.embedding IS NULL)
                THEN coalesce(t.embedding, s.embedding) ELSE s.embedding END,
           CASE WHEN op = 'upsert' OR (op = 'insert') = (s.embedding IS NULL)
                THEN coalesce(t.metadata, s.metadata) ELSE s.metadata END,
           CASE WHEN s.embedding IS NULL THEN '{}' ELSE payload END
    FROM states s JOIN turns t USING (db_id, ref) WHERE t.turn = s.turn + 1
),
final_vectors AS (
    SELECT * FROM (SELECT DISTINCT ON (db_id, ref) * FROM states ORDER BY turn DESC)
    WHERE embedding IS NOT NULL
)
