-- Answers to the due polls of enabled feeds, numbered in the order of arrival.
SELECT answer_id, row_number() OVER (ORDER BY answered_at, answer_id) AS "offset", feed_id, ticker,
       body AS value, answered_at AS received_at
FROM endpoint_answers JOIN (SELECT DISTINCT ON (feed_id) * FROM feeds WHERE enabled) USING (feed_id)
WHERE body IS NOT NULL AND asked_ms % (CASE WHEN poll_ms >= 1 THEN poll_ms ELSE 1000 END) = 0
