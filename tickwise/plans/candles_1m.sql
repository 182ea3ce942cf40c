-- 1-minute candles per ticker, open and close by arrival, 24 hours of grace.
WITH t AS (
    SELECT DISTINCT "offset", ticker, price, ts_ms
    FROM ticks
    WHERE price IS NOT NULL AND ts_ms IS NOT NULL
), c AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY ticker ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_ms
    FROM t
)
SELECT ticker AS tick,
       ts_ms - ts_ms % 60000 AS ts,
       min(price) AS low,
       max(price) AS high,
       arg_min(price, "offset") AS open,
       arg_max(price, "offset") AS close,
       CAST(sum(CAST(round(price * 100000) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100000 AS DOUBLE) AS intra_avg
FROM c
WHERE ts_ms - ts_ms % 60000 + 60000 + 86400000 > clock_ms
GROUP BY 1, 2
