-- Changes each moving-average request receives after its snapshot.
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
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series IN (SELECT series FROM series_defs) AND tick IS NOT NULL AND ts IS NOT NULL
), l AS (
    SELECT *,
           lag(seq) OVER k AS prev_seq,
           lag(doc IS NULL) OVER k AS prev_tomb
    FROM w
    WINDOW k AS (PARTITION BY series, tick, ts ORDER BY seq)
), f AS (
    SELECT *,
           CASE WHEN doc IS NOT NULL AND prev_seq IS NOT NULL AND NOT prev_tomb THEN 'replace'
                WHEN doc IS NOT NULL THEN 'insert'
                WHEN prev_seq IS NOT NULL AND NOT prev_tomb THEN 'delete'
           END AS op
    FROM l
)
SELECT r.request_id, f.seq, f.op, f.tick || '_' || CAST(f.ts AS VARCHAR) AS id, f.ts AS timestamp, f.doc.price AS price
FROM r JOIN f ON f.series = r.series AND f.tick = r.ticker
WHERE r.channel = 'rt-moving-stats' AND r.valid AND f.op IS NOT NULL
  AND f.written_at > r.requested_at AND f.ts >= r.cutoff_ms
