-- Ticks that each candle size drops for arriving beyond 24 hours of grace.
WITH t AS (
    SELECT DISTINCT "offset", ticker, price, ts_ms
    FROM ticks
    WHERE price IS NOT NULL AND ts_ms IS NOT NULL
), c AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY ticker ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_ms
    FROM t
)
SELECT "offset", ticker, ts_ms, CAST(n AS INTEGER) AS minutes, clock_ms, clock_ms - ts_ms AS late_ms
FROM c, (VALUES (1), (5), (30), (60)) AS s(n)
WHERE ts_ms - ts_ms % (n * 60000) + n * 60000 + 86400000 <= clock_ms
