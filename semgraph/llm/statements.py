"""Reference DuckDB SQL for the deterministic text jobs, run against views of the input tables.

These queries are short, naive executable specifications. No Spark job uses them.
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length
    FROM words
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
starts AS (
    SELECT row, place, word, length = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows),
fates AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN fates USING (row)
GROUP BY row, doc_id
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(body) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY body ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)),
words AS (
    SELECT row, is_item, item_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words),
windows AS (SELECT item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)),
stretches AS (
    SELECT row, place, run[:length] AS run
    FROM runs, (SELECT DISTINCT len(run) AS length FROM windows)
    WHERE NOT is_item),
hits AS (
    SELECT row, item_id, unnest(range(place, place + len(run))) AS place
    FROM stretches JOIN windows USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
           AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row)
WHERE NOT is_item
GROUP BY row, doc_id
"""

INFILLING_EXAMPLES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
           sha256(concat('42:', doc_id)) AS digest
    FROM documents),
drawn AS (
    SELECT *, len(units) AS n,
           [('0x' || substr(digest, 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM texts),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn),
parts AS (
    SELECT *, coalesce(array_to_string(units[:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1:], ''), '') AS tail
    FROM cut)
SELECT doc_id, n, form,
       IF(form = 'plain', NULL, length(head)) AS prefix_chars,
       IF(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts
"""
