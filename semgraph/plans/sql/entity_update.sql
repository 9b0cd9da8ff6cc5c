WITH entries AS (
    SELECT db_id, entity_id, 'Entity' AS label, seq, unnest(props) AS entry
    FROM graph_changes WHERE op = 'update_entity'
),
latest AS (
    SELECT db_id, entity_id, label,
           arg_max([entry.value], seq) FILTER (entry.key = 'name') AS new_name,
           arg_max([entry.value], seq) FILTER (entry.key = 'description') AS new_description,
           arg_max([entry.value], seq) FILTER (entry.key = 'type') AS new_type
    FROM entries GROUP BY ALL
)
SELECT node_key, db_id, label, entity_id, coalesce(new_name, [name])[1] AS name,
       coalesce(new_description, [description])[1] AS description,
       coalesce(new_type, [entity_type])[1] AS entity_type
FROM kg_nodes LEFT JOIN latest USING (db_id, entity_id, label)
