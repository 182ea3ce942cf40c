-- Each ticker's close, by arrival, of its newest 1-minute window.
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
SELECT ticker, max(ws) AS timestamp, arg_max(price, (ws, "offset")) AS price
FROM a
GROUP BY ticker
