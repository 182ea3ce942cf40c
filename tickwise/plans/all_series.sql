-- All seven served series computed from ticks, as one long table with a series column.
SELECT 'STATS_1M' AS series, tick, ts, low, high, open, close, intra_avg, CAST(NULL AS DOUBLE) AS price
FROM (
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
)
UNION ALL
SELECT 'STATS_5M' AS series, tick, ts, low, high, open, close, intra_avg, CAST(NULL AS DOUBLE) AS price
FROM (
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
       ts_ms - ts_ms % 300000 AS ts,
       min(price) AS low,
       max(price) AS high,
       arg_min(price, "offset") AS open,
       arg_max(price, "offset") AS close,
       CAST(sum(CAST(round(price * 100000) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100000 AS DOUBLE) AS intra_avg
FROM c
WHERE ts_ms - ts_ms % 300000 + 300000 + 86400000 > clock_ms
GROUP BY 1, 2
)
UNION ALL
SELECT 'STATS_30M' AS series, tick, ts, low, high, open, close, intra_avg, CAST(NULL AS DOUBLE) AS price
FROM (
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
       ts_ms - ts_ms % 1800000 AS ts,
       min(price) AS low,
       max(price) AS high,
       arg_min(price, "offset") AS open,
       arg_max(price, "offset") AS close,
       CAST(sum(CAST(round(price * 100000) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100000 AS DOUBLE) AS intra_avg
FROM c
WHERE ts_ms - ts_ms % 1800000 + 1800000 + 86400000 > clock_ms
GROUP BY 1, 2
)
UNION ALL
SELECT 'STATS_60M' AS series, tick, ts, low, high, open, close, intra_avg, CAST(NULL AS DOUBLE) AS price
FROM (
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
       ts_ms - ts_ms % 3600000 AS ts,
       min(price) AS low,
       max(price) AS high,
       arg_min(price, "offset") AS open,
       arg_max(price, "offset") AS close,
       CAST(sum(CAST(round(price * 100000) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100000 AS DOUBLE) AS intra_avg
FROM c
WHERE ts_ms - ts_ms % 3600000 + 3600000 + 86400000 > clock_ms
GROUP BY 1, 2
)
UNION ALL
SELECT 'MOVING_5M_AVG' AS series, tick, ts, CAST(NULL AS DOUBLE) AS low, CAST(NULL AS DOUBLE) AS high, CAST(NULL AS DOUBLE) AS open, CAST(NULL AS DOUBLE) AS close, CAST(NULL AS DOUBLE) AS intra_avg, price
FROM (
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
)
UNION ALL
SELECT 'MOVING_15M_AVG' AS series, tick, ts, CAST(NULL AS DOUBLE) AS low, CAST(NULL AS DOUBLE) AS high, CAST(NULL AS DOUBLE) AS open, CAST(NULL AS DOUBLE) AS close, CAST(NULL AS DOUBLE) AS intra_avg, price
FROM (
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
    FROM c, range(1, 16) AS r(k)
)
SELECT ticker AS tick,
       e AS ts,
       CAST(sum(CAST(round(price * 100000) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100000 AS DOUBLE) AS price
FROM w
WHERE e + 0 > clock_ms
  AND e <= (SELECT max(ts_ms) FROM t)
GROUP BY 1, 2
)
UNION ALL
SELECT 'MOVING_30M_AVG' AS series, tick, ts, CAST(NULL AS DOUBLE) AS low, CAST(NULL AS DOUBLE) AS high, CAST(NULL AS DOUBLE) AS open, CAST(NULL AS DOUBLE) AS close, CAST(NULL AS DOUBLE) AS intra_avg, price
FROM (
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
)
