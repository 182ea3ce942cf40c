WITH short AS (
-- Final 5-minute moving averages per ticker, labelled by window end, zero grace.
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
WHERE e + 0 > clock_ms
  AND e <= (SELECT max(ts_ms) FROM t)
GROUP BY 1, 2
), long AS (
-- Final 30-minute moving averages per ticker, labelled by window end, zero grace.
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
    FROM c, range(1, 31) AS r(k)
)
SELECT ticker AS tick,
       e AS ts,
       CAST(sum(CAST(round(price * 100000) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100000 AS DOUBLE) AS price
FROM w
WHERE e + 0 > clock_ms
  AND e <= (SELECT max(ts_ms) FROM t)
GROUP BY 1, 2
), sides AS (
  SELECT tick, ts, short.price AS avg_5m, long.price AS avg_30m, short.price > long.price AS above
  FROM short JOIN long USING (tick, ts) WHERE abs(short.price - long.price) > 1e-9 * abs(long.price)
), moved AS (
  SELECT *, lag(above) OVER (PARTITION BY tick ORDER BY ts) AS was_above FROM sides
)
SELECT tick, ts, CASE WHEN above THEN 'up' ELSE 'down' END AS direction, avg_5m, avg_30m
FROM moved WHERE above <> was_above
