-- What the live price gate remembers of each ticker after all writes.
WITH w AS (
    SELECT DISTINCT ON (seq) seq, tick, ts, doc FROM sink_records
    WHERE series = 'STATS_1M' AND tick IS NOT NULL AND ts IS NOT NULL
), l AS (
    SELECT *, coalesce(lag(doc IS NULL) OVER (PARTITION BY tick, ts ORDER BY seq), TRUE) AS absent FROM w
), g AS (
    SELECT *, max(ts) OVER (PARTITION BY tick ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM l WHERE doc IS NOT NULL
), newest AS (
    SELECT tick, max(ts) AS latest_ts FROM g GROUP BY tick
), last_passed AS (
    SELECT tick, doc.close AS prev_price FROM g
    WHERE earlier IS NULL OR ts > earlier OR (ts = earlier AND NOT absent)
    QUALIFY row_number() OVER (PARTITION BY tick ORDER BY seq DESC) = 1
), last_write AS (
    SELECT tick, ts AS latest_ts, doc IS NULL AS deleted FROM w
    QUALIFY row_number() OVER (PARTITION BY tick, ts ORDER BY seq DESC) = 1
)
SELECT tick, latest_ts, deleted, prev_price
FROM newest JOIN last_write USING (tick, latest_ts) JOIN last_passed USING (tick)
