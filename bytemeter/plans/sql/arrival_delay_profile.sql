-- Decoded feed messages per broker hour and band of broker time minus event time.
WITH users AS (
    SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
    FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(*) = 1
),
texts AS (
    SELECT *, decode(value) AS body FROM device_feed
),
checked AS (
    SELECT *,
        CASE
            WHEN value IS NULL THEN true
            WHEN NOT coalesce(json_valid(body), false) THEN true
            WHEN json_type(body) <> 'OBJECT' THEN true
            WHEN coalesce(json_type(body, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false) THEN true
            WHEN json_type(body, '$.timestamp') = 'UBIGINT'
                 AND TRY_CAST(CAST(json_extract(body, '$.timestamp') AS VARCHAR) AS BIGINT) IS NULL THEN true
            WHEN coalesce(json_type(body, '$.bytes') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false) THEN true
            WHEN json_type(body, '$.bytes') = 'UBIGINT'
                 AND TRY_CAST(CAST(json_extract(body, '$.bytes') AS VARCHAR) AS BIGINT) IS NULL THEN true
            WHEN coalesce(CAST(json_extract(body, '$.timestamp') AS BIGINT) NOT BETWEEN 0 AND 253402300799, false) THEN true
            ELSE false
        END AS rejected
    FROM texts
),
decoded AS (
    SELECT kafka_time,
           CAST(json_extract(body, '$.timestamp') AS BIGINT) AS timestamp,
           json_extract_string(body, '$.app') AS app,
           json_extract_string(body, '$.id') AS id,
           json_extract_string(body, '$.antenna_id') AS antenna_id,
           CAST(json_extract(body, '$.bytes') AS BIGINT) AS bytes
    FROM checked WHERE NOT rejected
),
delays AS (
    SELECT epoch_us(kafka_time) // 1000000 AS arrival, epoch_us(kafka_time) // 1000000 - timestamp AS delay
    FROM decoded WHERE timestamp IS NOT NULL
)
SELECT make_timestamp((arrival - arrival % 3600) * 1000000) AS timestamp,
       CASE WHEN delay < 0 THEN 'early'
            WHEN delay < 60 THEN 'under 1 min'
            WHEN delay < 360 THEN '1 to 6 min'
            WHEN delay < 3600 THEN '6 to 60 min'
            WHEN delay < 86400 THEN '1 to 24 h'
            ELSE '24 h or more' END AS delay_band,
       count(*) AS messages
FROM delays GROUP BY 1, 2
