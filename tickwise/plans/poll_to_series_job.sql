-- Four candle and three average series from the good answers to due polls of enabled feeds, in the order of arrival.
WITH r AS (
    SELECT row_number() OVER (ORDER BY answered_at, answer_id) AS "offset", ticker, body AS value
    FROM endpoint_answers JOIN (SELECT DISTINCT ON (feed_id) * FROM feeds WHERE enabled) USING (feed_id)
    WHERE body IS NOT NULL AND asked_ms % (CASE WHEN poll_ms >= 1 THEN poll_ms ELSE 1000 END) = 0
), p AS (
    SELECT *,
           value IS NOT NULL AND regexp_matches(value, '^\s*\{') AND json_valid(value) AS is_object
    FROM r
), f AS (
    SELECT *,
           CASE WHEN is_object THEN json_type(value, '$.last') END AS last_kind,
           CASE WHEN is_object THEN json_extract_string(value, '$.last') END AS last_text,
           CASE WHEN is_object THEN json_type(value, '$.volume.timestamp') END AS ts_kind,
           CASE WHEN is_object THEN json_extract_string(value, '$.volume.timestamp') END AS ts_text
    FROM p
), g AS (
    SELECT *,
           CASE WHEN last_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(last_text AS DOUBLE)
                WHEN last_kind = 'VARCHAR' AND regexp_full_match(last_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                     THEN TRY_CAST(last_text AS DOUBLE) END AS price,
           CASE WHEN ts_kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_text AS BIGINT) END AS ts_ms
    FROM f
), e AS (
    SELECT *,
           CASE WHEN value IS NULL THEN 'no payload'
                WHEN NOT is_object THEN 'bad json'
                WHEN price IS NULL THEN 'bad price'
                WHEN ts_kind IS NULL OR ts_kind = 'NULL' THEN 'no timestamp'
                WHEN ts_ms IS NULL OR ts_ms < 0 THEN 'bad timestamp'
           END AS error
    FROM g
), t AS (
    SELECT ticker, "offset", price, ts_ms,
           max(ts_ms) OVER (PARTITION BY ticker ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_ms
    FROM e WHERE error IS NULL
), w AS (
    SELECT 'STATS_' || n || 'M' AS series, ts_ms - ts_ms % (n * 60000) AS ts, t.*
    FROM t, (VALUES (1), (5), (30), (60)) AS s(n)
    WHERE ts_ms - ts_ms % (n * 60000) + n * 60000 + 86400000 > clock_ms
    UNION ALL
    SELECT 'MOVING_' || n || 'M_AVG', (ts_ms // 60000 + k) * 60000, t.*
    FROM t, (VALUES (5), (15), (30)) AS s(n), range(1, 31) AS r(k)
    WHERE k <= n AND (ts_ms // 60000 + k) * 60000 > clock_ms AND (ts_ms // 60000 + k) * 60000 <= (SELECT max(ts_ms) FROM t)
), a AS (
    SELECT series, ticker AS tick, ts, min(price) AS low, max(price) AS high, arg_min(price, "offset") AS open, arg_max(price, "offset") AS close,
           CAST(sum(CAST(round(price * 100000) AS BIGINT)) AS DOUBLE) / CAST(count(*) * 100000 AS DOUBLE) AS mean, series LIKE 'STATS%' AS candle
    FROM w GROUP BY ALL
)
SELECT series, tick, ts, CASE WHEN candle THEN low END AS low, CASE WHEN candle THEN high END AS high, CASE WHEN candle THEN open END AS open,
       CASE WHEN candle THEN close END AS close, CASE WHEN candle THEN mean END AS intra_avg, CASE WHEN NOT candle THEN mean END AS price
FROM a
