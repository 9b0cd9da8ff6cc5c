WITH RECURSIVE
-- include graph,
lines AS (SELECT DISTINCT src, dst, db_id FROM entity_edges WHERE label = 'REPORTS_TO'),
closure(node_key, ancestor_key, db_id, hops) USING KEY (node_key, ancestor_key) AS (
    SELECT src, dst, db_id, 1 FROM lines
    UNION ALL
    SELECT DISTINCT c.node_key, dst, c.db_id, c.hops + 1
    FROM closure c JOIN lines ON src = c.ancestor_key
    ANTI JOIN recurring.closure known ON known.node_key = c.node_key AND known.ancestor_key = dst
)
SELECT * FROM closure
