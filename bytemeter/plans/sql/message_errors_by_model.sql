-- Feed records and undecodable ones per device model and version.
WITH texts AS (SELECT value, decode(value) AS body FROM device_feed),
objects AS (
    SELECT value, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body FROM texts
),
checked AS (
    SELECT CASE WHEN json_type(body, '$.model') = 'VARCHAR' THEN json_extract_string(body, '$.model') END AS model,
           CASE WHEN json_type(body, '$.version') = 'VARCHAR' THEN json_extract_string(body, '$.version') END AS version,
           body IS NULL
           OR coalesce(json_type(body, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
           OR coalesce(json_type(body, '$.bytes') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
           OR (json_type(body, '$.bytes') = 'UBIGINT' AND TRY_CAST(json_extract_string(body, '$.bytes') AS BIGINT) IS NULL)
           OR (json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
               AND coalesce(TRY_CAST(json_extract_string(body, '$.timestamp') AS BIGINT) NOT BETWEEN 0 AND 253402300799, true))
           AS rejected
    FROM objects
)
SELECT model, version, count(*) AS messages, count(*) FILTER (rejected) AS rejected
FROM checked
GROUP BY model, version
