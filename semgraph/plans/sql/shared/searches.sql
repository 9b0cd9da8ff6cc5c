searches AS (
    SELECT * REPLACE (least(greatest(coalesce(k, 10), 1), 200) AS k),
           len(query_vector) = 768
               AND len(list_filter(query_vector, lambda x: isfinite(x))) = 768
               AND len(list_filter(query_vector, lambda x: x != 0)) > 0 AS usable
    FROM (SELECT DISTINCT ON (request_id) * FROM search_requests)
),
-- include nonzero_vectors
