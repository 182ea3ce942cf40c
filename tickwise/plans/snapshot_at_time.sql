-- The store as it stood at 2025-02-10 00:00 UTC, every row tagged init.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series IN (SELECT series FROM series_defs) AND tick IS NOT NULL AND ts IS NOT NULL
      AND written_at <= TIMESTAMPTZ '2025-02-10 00:00:00+00'
)
SELECT series, tick, ts, 'init' AS op, seq AS last_seq, doc.low AS low, doc.high AS high, doc.open AS open, doc.close AS close, doc.intra_avg AS intra_avg, doc.price AS price
FROM w
QUALIFY row_number() OVER (PARTITION BY series, tick, ts ORDER BY seq DESC) = 1 AND doc IS NOT NULL
