-- Recent stored moving averages of every ticker at all three sizes, 120 minutes before the newest stored label.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series IN ('MOVING_5M_AVG', 'MOVING_15M_AVG', 'MOVING_30M_AVG') AND tick IS NOT NULL AND ts IS NOT NULL
), s AS (
    SELECT series, tick, ts, seq AS last_seq, doc.low AS low, doc.high AS high, doc.open AS open, doc.close AS close, doc.intra_avg AS intra_avg, doc.price AS price
    FROM w
    QUALIFY row_number() OVER (PARTITION BY series, tick, ts ORDER BY seq DESC) = 1 AND doc IS NOT NULL
)
SELECT CAST(regexp_extract(series, '_([0-9]+)M', 1) AS INTEGER) AS frequency,
       tick || '_' || CAST(ts AS VARCHAR) AS id, ts AS timestamp, tick AS ticker, price
FROM s
WHERE ts >= (SELECT max(ts) FROM s) - 7200000
