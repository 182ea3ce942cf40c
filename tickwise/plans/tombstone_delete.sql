-- Keys removed by tombstones, with the removing write and the version removed.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series IN (SELECT series FROM series_defs) AND tick IS NOT NULL AND ts IS NOT NULL
), l AS (
    SELECT *,
           lag(seq) OVER k AS prev_seq,
           lag(doc IS NULL) OVER k AS prev_tomb,
           lead(seq) OVER k AS next_seq
    FROM w
    WINDOW k AS (PARTITION BY series, tick, ts ORDER BY seq)
)
SELECT series, tick, ts, seq,
       CASE WHEN prev_seq IS NOT NULL AND NOT prev_tomb THEN prev_seq END AS removed_seq,
       next_seq IS NULL AS final
FROM l
WHERE doc IS NULL
