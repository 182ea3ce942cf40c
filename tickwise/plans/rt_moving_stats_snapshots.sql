-- Stored averages each moving-average request receives at request time.
WITH q AS (
    SELECT *, CASE WHEN regexp_extract(frequency, '^\s*([+-]?[0-9]+)', 1) <> '' THEN CAST(greatest(least(TRY_CAST(regexp_extract(frequency, '^\s*([+-]?[0-9]+)', 1) AS DOUBLE), 2147483647), -2147483648) AS INTEGER) END AS f0, CASE WHEN regexp_extract(backfill, '^\s*([+-]?[0-9]+)', 1) <> '' THEN CAST(greatest(least(TRY_CAST(regexp_extract(backfill, '^\s*([+-]?[0-9]+)', 1) AS DOUBLE), 2147483647), -2147483648) AS INTEGER) END AS b0
    FROM subscriptions
    WHERE channel IN ('rt-stats', 'rt-moving-stats')
), a AS (
    SELECT *,
           CASE WHEN f0 IS NULL OR f0 = 0 THEN (CASE WHEN channel = 'rt-stats' THEN 1 ELSE 5 END) ELSE f0 END AS f,
           CASE WHEN b0 IS NULL OR b0 = 0 THEN 60 ELSE least(b0, 120) END AS b
    FROM q
), v AS (
    SELECT *,
           (channel = 'rt-stats' AND f IN (1, 5, 30, 60)) OR (channel = 'rt-moving-stats' AND f IN (5, 15, 30)) AS valid,
           epoch_us(requested_at) // 1000 AS requested_ms
    FROM a
), r AS (
    SELECT *,
           CASE WHEN valid AND channel = 'rt-stats' THEN 'STATS_' || f || 'M'
                WHEN valid THEN 'MOVING_' || f || 'M_AVG' END AS series,
           requested_ms - CAST(b AS BIGINT) * 60000 AS cutoff_ms
    FROM v
), w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records WHERE series IN ('MOVING_5M_AVG', 'MOVING_15M_AVG', 'MOVING_30M_AVG')
), j AS (
    SELECT r.request_id, w.*
    FROM r JOIN w ON w.series = r.series AND w.tick = r.ticker
    WHERE r.channel = 'rt-moving-stats' AND r.valid AND w.written_at <= r.requested_at AND w.ts >= r.cutoff_ms
    QUALIFY row_number() OVER (PARTITION BY r.request_id, w.series, w.tick, w.ts ORDER BY w.seq DESC) = 1
)
SELECT request_id, tick || '_' || CAST(ts AS VARCHAR) AS id, ts AS timestamp, tick AS ticker, doc.price AS price
FROM j
WHERE doc IS NOT NULL
