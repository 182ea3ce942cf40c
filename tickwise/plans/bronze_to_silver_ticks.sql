-- Silver ticks written by the bronze-to-silver stream once drained.
WITH r AS (
    SELECT DISTINCT "offset", ticker, value FROM raw_quotes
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
)
SELECT "offset", ticker, price, ts_ms FROM e WHERE error IS NULL
