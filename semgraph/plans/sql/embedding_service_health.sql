WITH
-- include replies
SELECT strftime(make_timestamp(epoch_us(sent_at)), '%Y-%m-%d') AS day, count(*) AS replies,
       count(*) FILTER (status != 200) AS http_errors,
       count(*) FILTER (status = 200 AND outcome != 'ok') AS unusable,
       count(*) FILTER (outcome = 'ok') / count(*) AS good_share
FROM replies WHERE status IS NOT NULL GROUP BY day
