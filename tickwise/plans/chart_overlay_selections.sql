-- Charts of four candle sizes, each with its own choice of averages, on one time axis per ticker.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records WHERE tick IS NOT NULL AND ts IS NOT NULL
), s AS (
    SELECT series, tick, ts, doc FROM w
    QUALIFY row_number() OVER (PARTITION BY series, tick, ts ORDER BY seq DESC) = 1 AND doc IS NOT NULL
), charts(candle, series) AS (
    VALUES (1, 'STATS_1M'), (5, 'STATS_5M'), (5, 'MOVING_5M_AVG'),
           (30, 'STATS_30M'), (30, 'MOVING_15M_AVG'), (30, 'MOVING_30M_AVG'),
           (60, 'STATS_60M'), (60, 'MOVING_5M_AVG'), (60, 'MOVING_15M_AVG'), (60, 'MOVING_30M_AVG')
)
SELECT candle, tick, ts,
       max(CASE WHEN series LIKE 'STATS%' THEN doc.open END) AS open,
       max(CASE WHEN series LIKE 'STATS%' THEN doc.high END) AS high,
       max(CASE WHEN series LIKE 'STATS%' THEN doc.low END) AS low,
       max(CASE WHEN series LIKE 'STATS%' THEN doc.close END) AS close,
       max(CASE WHEN series LIKE 'STATS%' THEN doc.intra_avg END) AS avg,
       max(CASE WHEN series = 'MOVING_5M_AVG' THEN doc.price END) AS avg_5m,
       max(CASE WHEN series = 'MOVING_15M_AVG' THEN doc.price END) AS avg_15m,
       max(CASE WHEN series = 'MOVING_30M_AVG' THEN doc.price END) AS avg_30m
FROM s JOIN charts USING (series)
GROUP BY candle, tick, ts
