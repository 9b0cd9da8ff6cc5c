SELECT request_id, vector_id IS NOT NULL AS found, metadata,
       CASE WHEN include_vector THEN embedding END AS embedding
FROM (SELECT DISTINCT ON (request_id) * FROM search_requests WHERE op = 'get') r
LEFT JOIN kg_vectors v ON v.db_id = r.db_id AND vector_id = lower(source_id)
