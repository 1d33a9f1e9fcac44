-- The first record that takes an email and quota over the quota within each hour, in order of arrival.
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
    SELECT kafka_time, topic, partition, "offset",
           CAST(json_extract(body, '$.timestamp') AS BIGINT) AS timestamp,
           json_extract_string(body, '$.app') AS app,
           json_extract_string(body, '$.id') AS id,
           json_extract_string(body, '$.antenna_id') AS antenna_id,
           CAST(json_extract(body, '$.bytes') AS BIGINT) AS bytes
    FROM checked WHERE NOT rejected
),
running AS (
    SELECT u.email, u.quota, d.timestamp - d.timestamp % 3600 AS hour, d.kafka_time, d.topic, d.partition, d."offset",
           sum(d.bytes) OVER (
               PARTITION BY u.email, u.quota, d.timestamp - d.timestamp % 3600
               ORDER BY d.kafka_time, d.topic, d.partition, d."offset"
               ROWS UNBOUNDED PRECEDING
           ) AS usage
    FROM decoded d JOIN users u ON d.id = u.id
    WHERE d.timestamp IS NOT NULL AND d.bytes IS NOT NULL
),
over AS (
    SELECT *, row_number() OVER (
        PARTITION BY email, quota, hour ORDER BY kafka_time, topic, partition, "offset", usage
    ) AS place
    FROM running WHERE usage > quota
)
SELECT email, quota, make_timestamp(hour * 1000000) AS timestamp, CAST(usage AS BIGINT) AS usage, kafka_time AS alert_time
FROM over WHERE place = 1
