SELECT db_id, coalesce(nodes, 0) AS nodes, coalesce(edges, 0) AS edges, coalesce(vectors, 0) AS vectors,
       coalesce(description_chars, 0)::BIGINT AS description_chars,
       coalesce(edge_props, 0)::BIGINT AS edge_props,
       coalesce(metadata_chars, 0)::BIGINT AS metadata_chars, coalesce(mass, 0) AS embedding_mass
FROM kg_spaces
LEFT JOIN (
    SELECT db_id, count(*) AS nodes, sum(length(description)) AS description_chars
    FROM kg_nodes GROUP BY db_id
) USING (db_id)
LEFT JOIN (
    SELECT db_id, count(*) AS edges, sum(len(props)) AS edge_props FROM kg_edges GROUP BY db_id
) USING (db_id)
LEFT JOIN (
    SELECT db_id, count(*) AS vectors, sum(length(metadata)) AS metadata_chars,
           sum(list_sum(list_transform(embedding, lambda x: abs(x::DOUBLE)))) AS mass
    FROM kg_vectors GROUP BY db_id
) USING (db_id)
