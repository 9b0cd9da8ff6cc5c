WITH split AS (
    SELECT DISTINCT ON (seq) seq, db_id, vector_id,
           CASE WHEN trim(embedding_text, '[]') = '' THEN []
                ELSE string_split(trim(embedding_text, '[]'), ',') END AS pieces
    FROM vector_changes WHERE op = 'import'
)
SELECT seq, db_id, vector_id,
       CASE WHEN pieces IS NULL THEN 'null_text'
            WHEN len(list_filter(pieces, lambda piece: NOT regexp_full_match(
                piece, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*'))) > 0
            THEN 'not_a_number'
            WHEN len(pieces) != 768 THEN 'bad_dim'
            WHEN len(list_filter(try_cast(pieces AS FLOAT[]), lambda x: isfinite(x))) != 768
            THEN 'non_finite'
            ELSE 'ok' END AS status,
       CASE WHEN status != 'not_a_number' THEN len(pieces)::INT END AS dim,
       CASE WHEN status = 'ok' THEN try_cast(pieces AS FLOAT[]) END AS embedding
FROM split
