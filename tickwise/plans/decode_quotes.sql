-- Typed quote fields of every bronze record; bad bodies give nulls, flagged corrupt.
WITH r AS (
    SELECT DISTINCT "offset", ticker, value FROM raw_quotes
), p AS (
    SELECT "offset", ticker,
           CASE WHEN value IS NOT NULL AND regexp_matches(value, '^\s*\{') AND json_valid(value) THEN value END AS value,
           '$.volume."' || split_part(ticker, '-', 1) || '"' AS base_path,
           '$.volume."' || split_part(ticker, '-', 2) || '"' AS quote_path
    FROM r
)
SELECT "offset", ticker,
       CASE WHEN json_type(value, '$.bid') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(value, '$.bid') AS DOUBLE)
                WHEN json_type(value, '$.bid') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.bid'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                     THEN TRY_CAST(json_extract_string(value, '$.bid') AS DOUBLE) END AS bid,
       CASE WHEN json_type(value, '$.ask') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(value, '$.ask') AS DOUBLE)
                WHEN json_type(value, '$.ask') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.ask'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                     THEN TRY_CAST(json_extract_string(value, '$.ask') AS DOUBLE) END AS ask,
       CASE WHEN json_type(value, '$.last') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(value, '$.last') AS DOUBLE)
                WHEN json_type(value, '$.last') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.last'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                     THEN TRY_CAST(json_extract_string(value, '$.last') AS DOUBLE) END AS last,
       CASE WHEN json_type(value, base_path) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(value, base_path) AS DOUBLE)
            WHEN json_type(value, base_path) = 'VARCHAR' AND regexp_full_match(json_extract_string(value, base_path), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(json_extract_string(value, base_path) AS DOUBLE) END AS vol_base,
       CASE WHEN json_type(value, quote_path) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(value, quote_path) AS DOUBLE)
            WHEN json_type(value, quote_path) = 'VARCHAR' AND regexp_full_match(json_extract_string(value, quote_path), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(json_extract_string(value, quote_path) AS DOUBLE) END AS vol_quote,
       CASE WHEN json_type(value, '$.volume.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.volume.timestamp') AS BIGINT) END AS timestamp,
       value IS NULL AS corrupt
FROM p
