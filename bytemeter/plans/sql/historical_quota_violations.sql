-- Pooled usage per email, quota and hour over the quota, every filed historical hour.
WITH users AS (
    SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
    FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(*) = 1
),
joined AS (
    SELECT a.timestamp, a.bytes, u.email, u.quota FROM historical_usage a JOIN users u ON a.id = u.id
    WHERE a.year IS NOT NULL AND a.month IS NOT NULL AND a.day IS NOT NULL AND a.hour IS NOT NULL
)
SELECT email, CAST(sum(bytes) AS BIGINT) AS usage, quota,
       make_timestamp((timestamp - ((timestamp % 3600) + 3600) % 3600) * 1000000) AS timestamp
FROM joined
WHERE timestamp IS NOT NULL
GROUP BY email, quota, 4
HAVING sum(bytes) > quota
