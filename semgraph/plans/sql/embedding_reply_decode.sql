WITH
-- include replies
SELECT text_id, outcome, layout, CASE WHEN outcome = 'ok' THEN numbers END AS embedding FROM replies
