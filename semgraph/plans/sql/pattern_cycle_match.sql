WITH
-- include graph,
jobs AS (SELECT * FROM entity_edges WHERE label = 'WORKS_FOR'),
reports AS (SELECT * FROM entity_edges WHERE label = 'WROTE')
SELECT a.edge_key AS job_edge, b.edge_key AS coauthor_job_edge,
       c.edge_key AS coauthor_report_edge, d.edge_key AS report_edge, a.db_id,
       a.src AS author_key, a.dst AS firm_key, b.src AS coauthor_key, c.dst AS report_key
FROM jobs a
JOIN jobs b ON b.dst = a.dst AND b.edge_key != a.edge_key
JOIN reports c ON c.src = b.src
JOIN reports d ON d.dst = c.dst AND d.src = a.src AND d.edge_key != c.edge_key
