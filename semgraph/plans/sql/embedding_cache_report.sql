SELECT db_id, count(*) AS calls, count(*) - count(content) AS null_texts, count(content_hash) AS hits,
       count(content) - count(content_hash) AS misses, count(DISTINCT content) AS distinct_texts,
       count(DISTINCT content) FILTER (content_hash IS NULL) AS texts_to_embed
FROM (SELECT DISTINCT ON (text_id) * FROM embed_calls)
LEFT JOIN embedding_cache ON content_hash = sha256(content)
GROUP BY db_id
