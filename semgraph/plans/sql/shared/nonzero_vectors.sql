nonzero AS (SELECT * FROM kg_vectors WHERE list_max(embedding) != 0 OR list_min(embedding) != 0)
