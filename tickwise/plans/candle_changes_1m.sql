-- The 1-minute candle change stream: the candle after each admitted tick.
WITH t AS (
    SELECT DISTINCT "offset", ticker, price, ts_ms
    FROM ticks
    WHERE price IS NOT NULL AND ts_ms IS NOT NULL
), c AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY ticker ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_ms
    FROM t
), a AS (
    SELECT *, ts_ms - ts_ms % 60000 AS ws FROM c WHERE ts_ms - ts_ms % 60000 + 60000 + 86400000 > clock_ms
)
SELECT "offset" AS seq,
       ticker AS tick,
       ws AS ts,
       CASE WHEN row_number() OVER w = 1 THEN 'insert' ELSE 'replace' END AS op,
       min(price) OVER w AS low,
       max(price) OVER w AS high,
       first(price) OVER w AS open,
       price AS close,
       CAST(sum(CAST(round(price * 100000) AS BIGINT)) OVER w AS DOUBLE) / CAST(count(*) OVER w * 100000 AS DOUBLE) AS intra_avg
FROM a
WINDOW w AS (PARTITION BY ticker, ws ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
