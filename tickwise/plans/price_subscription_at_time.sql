-- A live price subscription opened at a fixed moment, for every ticker.
WITH w AS (
    SELECT DISTINCT ON (seq) seq, tick, ts, doc, written_at FROM sink_records
    WHERE series = 'STATS_1M' AND tick IS NOT NULL AND ts IS NOT NULL
), l AS (
    SELECT *, coalesce(lag(doc IS NULL) OVER (PARTITION BY tick, ts ORDER BY seq), TRUE) AS absent FROM w
), held AS (
    SELECT * FROM w WHERE written_at <= TIMESTAMPTZ '2025-02-10 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY tick, ts ORDER BY seq DESC) = 1 AND doc IS NOT NULL
), first AS (
    SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY tick ORDER BY ts DESC) = 1
), later AS (
    SELECT l.*, greatest(first.ts, max(l.ts) OVER (
               PARTITION BY l.tick ORDER BY l.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS newest
    FROM l JOIN first ON l.tick = first.tick
    WHERE l.doc IS NOT NULL AND l.written_at > TIMESTAMPTZ '2025-02-10 00:00:00+00'
)
SELECT seq, 'init' AS op, tick AS ticker, ts AS "timestamp", doc.close AS price FROM first
UNION ALL
SELECT seq, CASE WHEN absent THEN 'insert' ELSE 'replace' END, tick, ts, doc.close FROM later
WHERE ts > newest OR (ts = newest AND NOT absent)
