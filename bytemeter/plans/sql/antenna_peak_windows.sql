-- Per antenna and UTC day, the 5-minute window with the most bytes of known users (earliest on ties).
WITH users AS (
    SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
    FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(*) = 1
),
windows AS (
    SELECT a.timestamp - ((a.timestamp % 300) + 300) % 300 AS start, a.antenna_id, CAST(sum(a.bytes) AS BIGINT) AS value
    FROM usage_archive a JOIN users u ON a.id = u.id
    WHERE a.timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT make_timestamp((start - ((start % 86400) + 86400) % 86400) * 1000000) AS day,
       antenna_id, make_timestamp(start * 1000000) AS timestamp, value
FROM windows
WHERE value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY start - ((start % 86400) + 86400) % 86400, antenna_id ORDER BY value DESC, start ASC
) = 1
