WITH
-- include graph,
employers AS (
    SELECT dst AS node_key, count(DISTINCT src) AS staff,
           count(DISTINCT src)
               FILTER (src NOT IN (SELECT src FROM kg_edges WHERE label = 'REPORTS_TO')) AS unmanaged,
           min(list_filter(
               props, lambda p: p.key = 'from_year' AND regexp_full_match(p.value, '[0-9]{4}')
           )[1].value::INT) AS first_year
    FROM entity_edges WHERE label = 'WORKS_FOR' GROUP BY dst
)
SELECT db_id, row_number() OVER (PARTITION BY db_id ORDER BY staff DESC, node_key)::INT AS rank,
       node_key, name, staff, unmanaged, first_year
FROM employers JOIN entities USING (node_key) QUALIFY rank <= 3
