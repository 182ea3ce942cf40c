-- The latest stored 1-minute close each price request starts from.
WITH r AS (
    SELECT * FROM subscriptions WHERE channel = 'rt-price' AND ticker IS NOT NULL
), w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records WHERE series = 'STATS_1M' AND ts IS NOT NULL
), j AS (
    SELECT r.request_id, w.*
    FROM r JOIN w ON w.tick = r.ticker AND w.written_at <= r.requested_at
    QUALIFY row_number() OVER (PARTITION BY r.request_id, w.ts ORDER BY w.seq DESC) = 1
)
SELECT request_id, tick AS ticker, ts AS timestamp, doc.close AS price
FROM j
WHERE doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC) = 1
