-- Each passing live price update with its colour and direction.
WITH c AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series = 'STATS_1M' AND tick IS NOT NULL AND ts IS NOT NULL
), l AS (
    SELECT *,
           lag(seq) OVER (PARTITION BY tick, ts ORDER BY seq) AS prev_seq,
           lag(doc IS NULL) OVER (PARTITION BY tick, ts ORDER BY seq) AS prev_tomb
    FROM c
), ch AS (
    SELECT seq, tick, ts,
           CASE WHEN prev_seq IS NULL OR prev_tomb THEN 'insert' ELSE 'replace' END AS op,
           doc.close AS price
    FROM l
    WHERE doc IS NOT NULL
), g AS (
    SELECT *,
           max(ts) OVER (PARTITION BY tick ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_ts
    FROM ch
), gp AS (
    SELECT *, (latest_ts IS NULL OR ts > latest_ts OR (ts = latest_ts AND op = 'replace')) AS passed
    FROM g
), d AS (
    SELECT seq, tick, price,
           CASE WHEN row_number() OVER t = 1 THEN 0.0 ELSE lag(price) OVER t END AS prev_price
    FROM gp
    WHERE passed
    WINDOW t AS (PARTITION BY tick ORDER BY seq)
)
SELECT seq, tick, price, prev_price,
       CASE WHEN prev_price < price THEN 'red' ELSE 'green' END AS color,
       CASE WHEN price IS NULL OR prev_price IS NULL THEN NULL
            WHEN price > prev_price THEN 'up' WHEN price < prev_price THEN 'down' ELSE 'flat' END AS direction
FROM d
