WITH
-- include items
SELECT seq, verdict, len(embedding)::INT AS dim, clean_id
FROM checked WHERE op IN ('upsert', 'insert')
