calls AS (SELECT DISTINCT ON (seq) * FROM graph_changes SEMI JOIN kg_spaces USING (db_id))
