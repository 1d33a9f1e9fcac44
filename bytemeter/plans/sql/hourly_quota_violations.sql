-- Pooled usage per email and quota over the quota, hour 2024-03-05T18:00Z.
WITH users AS (
    SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
    FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(*) = 1
),
hour_slice AS (
    SELECT * FROM usage_archive WHERE year = 2024 AND month = 3 AND day = 5 AND hour = 18
),
joined AS (SELECT s.timestamp, s.bytes, u.email, u.quota FROM hour_slice s JOIN users u ON s.id = u.id)
SELECT email, CAST(sum(bytes) AS BIGINT) AS usage, quota,
       make_timestamp((timestamp - ((timestamp % 3600) + 3600) % 3600) * 1000000) AS timestamp
FROM joined
WHERE timestamp IS NOT NULL
GROUP BY email, quota, 4
HAVING sum(bytes) > quota
