WITH
-- include replies
SELECT text_id, content_hash,
       CASE WHEN embedding IS NULL THEN 'failed' WHEN added_by = text_id THEN 'service'
            ELSE 'cache' END AS outcome,
       embedding
FROM embedded
