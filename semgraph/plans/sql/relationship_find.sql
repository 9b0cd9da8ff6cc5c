WITH
-- include graph
SELECT request_id, edge_key, here AS from_key, there AS to_key, forward, e.label, e.rel_id
FROM (SELECT DISTINCT ON (request_id) * FROM graph_requests WHERE op = 'find_relationships') r
JOIN kg_edges e USING (db_id) JOIN steps USING (edge_key)
JOIN entities a ON a.node_key = here JOIN entities b ON b.node_key = there
WHERE coalesce(r.entity_id, '') IN ('', a.entity_id) AND coalesce(other_id, '') IN ('', b.entity_id)
  AND coalesce(relation, '') IN ('', e.label)
