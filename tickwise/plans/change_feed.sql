-- Every applied write as insert, replace or delete with the full new row.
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
