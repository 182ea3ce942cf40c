WITH usable AS (
  SELECT DISTINCT "offset", ticker, price, ts_ms FROM ticks WHERE price IS NOT NULL AND ts_ms IS NOT NULL
), clocked AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY ticker ORDER BY "offset") AS clock_ms FROM usable
), sized AS (
  SELECT *, ts_ms - ts_ms % (minutes * 60000) AS ts
  FROM clocked, (SELECT unnest([1, 5, 30, 60]) AS minutes)
), kept AS (
  SELECT *, ts + minutes * 60000 <= clock_ms AS late FROM sized WHERE ts + minutes * 60000 + 86400000 > clock_ms
)
SELECT ticker AS tick, minutes, ts, count(*) FILTER (late) AS late_ticks,
  min(price) FILTER (NOT late) AS first_low, max(price) FILTER (NOT late) AS first_high,
  arg_max(price, "offset") FILTER (NOT late) AS first_close, CAST(sum(CAST(round(price * 100000) AS BIGINT)) FILTER (NOT late) AS DOUBLE) / CAST(nullif(count(*) FILTER (NOT late), 0) * 100000 AS DOUBLE) AS first_avg,
  min(price) AS low, max(price) AS high, arg_max(price, "offset") AS close, CAST(sum(CAST(round(price * 100000) AS BIGINT)) AS DOUBLE) / CAST(nullif(count(*), 0) * 100000 AS DOUBLE) AS intra_avg
FROM kept GROUP BY ticker, minutes, ts HAVING count(*) FILTER (late) > 0
