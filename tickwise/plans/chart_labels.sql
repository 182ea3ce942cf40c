-- Each stored candle with a UTC hour-and-minute label and a body colour.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series IN ('STATS_1M', 'STATS_5M', 'STATS_30M', 'STATS_60M') AND tick IS NOT NULL AND ts IS NOT NULL
), s AS (
    SELECT series, tick, ts, seq AS last_seq, doc.low AS low, doc.high AS high, doc.open AS open, doc.close AS close, doc.intra_avg AS intra_avg, doc.price AS price
    FROM w
    QUALIFY row_number() OVER (PARTITION BY series, tick, ts ORDER BY seq DESC) = 1 AND doc IS NOT NULL
)
SELECT series, tick, ts,
       strftime(make_timestamp(ts * 1000), '%-I:%M %p') AS time_label,
       CASE WHEN open IS NULL OR close IS NULL THEN NULL WHEN close >= open THEN 'green' ELSE 'red' END AS color
FROM s
