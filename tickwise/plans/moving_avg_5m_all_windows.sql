-- Every 5-minute moving-average window with 24 hours of grace.
WITH t AS (
    SELECT DISTINCT "offset", ticker, price, ts_ms
    FROM ticks
    WHERE price IS NOT NULL AND ts_ms IS NOT NULL
), c AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY ticker ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_ms
    FROM t
), w AS (
    SELECT ticker, price, clock_ms, (ts_ms // 60000 + k) * 60000 AS e
    FROM c, range(1, 6) AS r(k)
)
SELECT ticker AS tick,
       e AS ts,
       CAST(sum(CAST(round(price * 100000) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100000 AS DOUBLE) AS price
FROM w
WHERE e + 86400000 > clock_ms
GROUP BY 1, 2
