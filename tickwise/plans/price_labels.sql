-- Each ticker's latest price formatted with two decimals, grouped and plain.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series = 'STATS_1M' AND tick IS NOT NULL AND ts IS NOT NULL
), s AS (
    SELECT series, tick, ts, seq AS last_seq, doc.low AS low, doc.high AS high, doc.open AS open, doc.close AS close, doc.intra_avg AS intra_avg, doc.price AS price
    FROM w
    QUALIFY row_number() OVER (PARTITION BY series, tick, ts ORDER BY seq DESC) = 1 AND doc IS NOT NULL
), p AS (
    SELECT tick AS ticker, close AS price,
           round(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 18)), 2) AS r
    FROM s
    QUALIFY row_number() OVER (PARTITION BY tick ORDER BY ts DESC) = 1
)
SELECT ticker, price, format('{:,.2f}', r) AS grouped, CAST(CAST(r AS DECIMAL(38, 2)) AS VARCHAR) AS plain
FROM p
