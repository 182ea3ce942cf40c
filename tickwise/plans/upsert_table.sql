-- Per key, the state its latest write left, deletions included.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series IN (SELECT series FROM series_defs) AND tick IS NOT NULL AND ts IS NOT NULL
)
SELECT series, tick, ts,
       max(seq) OVER k AS last_seq,
       count(*) OVER k AS writes,
       doc IS NULL AS deleted,
       doc.low AS low, doc.high AS high, doc.open AS open, doc.close AS close, doc.intra_avg AS intra_avg, doc.price AS price
FROM w
WINDOW k AS (PARTITION BY series, tick, ts)
QUALIFY row_number() OVER (PARTITION BY series, tick, ts ORDER BY seq DESC) = 1
