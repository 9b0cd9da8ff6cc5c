WITH
-- include items
SELECT db_id, strftime(make_timestamp(epoch_us(sent_at)), '%Y-%m-%d') AS day,
       count(*) FILTER (op = 'insert' AND verdict = 'ok') AS inserted,
       count(*) FILTER (op = 'upsert' AND verdict = 'ok') AS updated,
       count(*) FILTER (verdict != 'ok') AS errors,
       count(*) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS late
FROM checked WHERE op IN ('insert', 'upsert') GROUP BY ALL
