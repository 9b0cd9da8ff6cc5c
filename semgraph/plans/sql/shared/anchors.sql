-- include searches,
anchors AS (
    SELECT s.*, vector_id AS anchor_id, embedding AS query
    FROM searches s JOIN nonzero v ON v.db_id = s.db_id AND vector_id = lower(source_id)
    WHERE op = 'by_id'
)
