-- Writes as stored documents with a composite _id.
WITH w AS (
    SELECT DISTINCT ON (seq) * FROM sink_records
    WHERE series IN (SELECT series FROM series_defs) AND tick IS NOT NULL AND ts IS NOT NULL
)
SELECT seq, series, {'tick': tick, 'ts': ts} AS _id, doc IS NULL AS tombstone, doc.low AS low, doc.high AS high, doc.open AS open, doc.close AS close, doc.intra_avg AS intra_avg, doc.price AS price
FROM w
