-- Hourly bytes per antenna, app and user for the archived hour 2024-03-05T18:00Z, known users only.
WITH users AS (
    SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
    FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(*) = 1
),
hour_slice AS (
    SELECT * FROM usage_archive WHERE year = 2024 AND month = 3 AND day = 5 AND hour = 18
),
joined AS (SELECT s.* FROM hour_slice s JOIN users u ON s.id = u.id)
SELECT make_timestamp((timestamp - ((timestamp % 3600) + 3600) % 3600) * 1000000) AS timestamp, antenna_id AS id,
       CAST(sum(bytes) AS BIGINT) AS value, 'antenna_total_bytes' AS type
FROM joined WHERE timestamp IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT make_timestamp((timestamp - ((timestamp % 3600) + 3600) % 3600) * 1000000), app,
       CAST(sum(bytes) AS BIGINT), 'app_total_bytes'
FROM joined WHERE timestamp IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT make_timestamp((timestamp - ((timestamp % 3600) + 3600) % 3600) * 1000000), id,
       CAST(sum(bytes) AS BIGINT), 'user_total_bytes'
FROM joined WHERE timestamp IS NOT NULL GROUP BY 1, 2
