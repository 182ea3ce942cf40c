-- Each ticker's close of its newest stored 1-minute candle.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series = 'STATS_1M' AND tick IS NOT NULL AND ts IS NOT NULL
), s AS (
    SELECT series, tick, ts, seq AS last_seq, doc.low AS low, doc.high AS high, doc.open AS open, doc.close AS close, doc.intra_avg AS intra_avg, doc.price AS price
    FROM w
    QUALIFY row_number() OVER (PARTITION BY series, tick, ts ORDER BY seq DESC) = 1 AND doc IS NOT NULL
)
SELECT tick AS ticker, ts AS timestamp, close AS price
FROM s
QUALIFY row_number() OVER (PARTITION BY tick ORDER BY ts DESC) = 1
