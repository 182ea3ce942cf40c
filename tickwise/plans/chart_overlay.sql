-- Stored 1-minute candles and the three averages on one time axis per ticker.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series IN ('STATS_1M', 'MOVING_5M_AVG', 'MOVING_15M_AVG', 'MOVING_30M_AVG') AND tick IS NOT NULL AND ts IS NOT NULL
), s AS (
    SELECT series, tick, ts, seq AS last_seq, doc.low AS low, doc.high AS high, doc.open AS open, doc.close AS close, doc.intra_avg AS intra_avg, doc.price AS price
    FROM w
    QUALIFY row_number() OVER (PARTITION BY series, tick, ts ORDER BY seq DESC) = 1 AND doc IS NOT NULL
)
SELECT tick, ts,
       max(CASE WHEN series = 'STATS_1M' THEN open END) AS open,
       max(CASE WHEN series = 'STATS_1M' THEN high END) AS high,
       max(CASE WHEN series = 'STATS_1M' THEN low END) AS low,
       max(CASE WHEN series = 'STATS_1M' THEN close END) AS close,
       max(CASE WHEN series = 'STATS_1M' THEN intra_avg END) AS avg,
       max(CASE WHEN series = 'MOVING_5M_AVG' THEN price END) AS avg_5m,
       max(CASE WHEN series = 'MOVING_15M_AVG' THEN price END) AS avg_15m,
       max(CASE WHEN series = 'MOVING_30M_AVG' THEN price END) AS avg_30m
FROM s
GROUP BY tick, ts
