-- Every change of the store as a message to its series' channel, and the price of 1-minute candles to rt-price.
WITH changes AS (
WITH w AS (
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
SELECT seq, series, tick, ts, op, doc.low AS low, doc.high AS high, doc.open AS open, doc.close AS close, doc.intra_avg AS intra_avg, doc.price AS price
FROM f
WHERE op IS NOT NULL
)
SELECT channel, seq, op, series, tick || '_' || CAST(ts AS VARCHAR) AS id, tick AS ticker, ts AS timestamp,
       CASE WHEN kind = 'candle' THEN low END AS low, CASE WHEN kind = 'candle' THEN high END AS high, CASE WHEN kind = 'candle' THEN open END AS open,
       CASE WHEN kind = 'candle' THEN close END AS close, CASE WHEN kind = 'candle' THEN intra_avg END AS avg, CASE WHEN kind = 'average' THEN price END AS price
FROM changes JOIN (SELECT DISTINCT ON (series) * FROM series_defs) USING (series)
UNION ALL
SELECT 'rt-price', seq, op, series, tick || '_' || CAST(ts AS VARCHAR), tick, ts, NULL, NULL, NULL, NULL, NULL, close
FROM changes WHERE series = 'STATS_1M' AND op <> 'delete'
