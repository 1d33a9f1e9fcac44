-- Hourly bytes per antenna, app and user over the filed archive hours, known users only.
WITH users AS (
    SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
    FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(*) = 1
),
joined AS (
    SELECT a.* FROM usage_archive a JOIN users u ON a.id = u.id
    WHERE a.year IS NOT NULL AND a.month IS NOT NULL AND a.day IS NOT NULL AND a.hour IS NOT NULL
)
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
