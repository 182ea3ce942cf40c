-- Snapshot plus later changes folded by row id: the store after all writes.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series IN (SELECT series FROM series_defs) AND tick IS NOT NULL AND ts IS NOT NULL
), s AS (
    SELECT series, tick, ts, seq AS last_seq, doc.low AS low, doc.high AS high, doc.open AS open, doc.close AS close, doc.intra_avg AS intra_avg, doc.price AS price
    FROM w
    QUALIFY row_number() OVER (PARTITION BY series, tick, ts ORDER BY seq DESC) = 1 AND doc IS NOT NULL
)
SELECT series, tick || '_' || CAST(ts AS VARCHAR) AS id, ts AS timestamp, tick AS ticker,
       low, high, open, close, intra_avg, price
FROM s
