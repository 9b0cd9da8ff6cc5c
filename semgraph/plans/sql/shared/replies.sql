bodies AS (
    SELECT *, sha256(content) AS content_hash,
           CASE WHEN status = 200 AND json_valid(response) THEN response END::JSON AS body
    FROM (SELECT DISTINCT ON (text_id) * FROM embed_calls)
),
located AS (
    SELECT *,
           CASE WHEN json_exists(body, '$.embeddings') THEN 'embeddings'
                WHEN json_exists(body, '$.embedding') THEN 'embedding'
                WHEN json_exists(body, '$.data') THEN 'data'
                WHEN json_type(body, '$[0]') = 'ARRAY' THEN 'nested'
                WHEN json_type(body) = 'ARRAY' THEN 'flat' END AS layout,
           json_extract(body, CASE layout
               WHEN 'embeddings' THEN '$.embeddings[0]' WHEN 'embedding' THEN '$.embedding'
               WHEN 'data' THEN '$.data[0].embedding' WHEN 'nested' THEN '$[0]' ELSE '$' END) AS place
    FROM bodies
),
replies AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'no_reply'
                WHEN status != 200 THEN 'http_error'
                WHEN body IS NULL THEN 'bad_json'
                WHEN json_type(place) IS DISTINCT FROM 'ARRAY' THEN 'bad_layout'
                WHEN len(numbers) != 768 THEN 'bad_dim'
                WHEN len(list_filter(numbers, lambda x: isfinite(x))) != 768 THEN 'bad_element'
                ELSE 'ok' END AS outcome
    FROM (SELECT *, try_cast(json_extract_string(place, '$[*]') AS FLOAT[]) AS numbers FROM located)
),
grown_cache AS (
    SELECT content_hash, embedding, NULL::BIGINT AS text_id FROM embedding_cache
    UNION ALL
    SELECT content_hash, arg_min(numbers, text_id), min(text_id)
    FROM replies ANTI JOIN embedding_cache USING (content_hash)
    WHERE outcome = 'ok' AND content IS NOT NULL GROUP BY content_hash
),
embedded AS (
    SELECT r.text_id, db_id, op, vector_id, r.content_hash, embedding, c.text_id AS added_by
    FROM replies r LEFT JOIN grown_cache c
        ON c.content_hash = r.content_hash AND coalesce(c.text_id, r.text_id) <= r.text_id
)
