-- Writes that cannot be stored, with the reason.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
), e AS (
    SELECT seq, series, tick, ts,
           CASE WHEN series IS NULL OR series NOT IN (SELECT series FROM series_defs) THEN 'unknown series'
                WHEN tick IS NULL OR ts IS NULL THEN 'null key'
           END AS error
    FROM w
)
SELECT * FROM e WHERE error IS NOT NULL
