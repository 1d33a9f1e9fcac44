-- Hourly bytes per antenna_id for the archived hour 2024-03-05T18:00Z, known users only.
WITH users AS (
    SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
    FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(*) = 1
),
hour_slice AS (
    SELECT * FROM usage_archive WHERE year = 2024 AND month = 3 AND day = 5 AND hour = 18
)
SELECT make_timestamp((s.timestamp - ((s.timestamp % 3600) + 3600) % 3600) * 1000000) AS timestamp,
       s.antenna_id AS id,
       CAST(sum(s.bytes) AS BIGINT) AS value,
       'antenna_total_bytes' AS type
FROM hour_slice s JOIN users u ON s.id = u.id
WHERE s.timestamp IS NOT NULL
GROUP BY 1, 2
