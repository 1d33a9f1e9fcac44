-- Moves between successive messages of an id with different antennas, at most 30 minutes apart.
WITH sent AS (
    SELECT DISTINCT id, antenna_id, timestamp FROM usage_archive
    WHERE id IS NOT NULL AND antenna_id IS NOT NULL AND timestamp BETWEEN 0 AND 253402300799
),
followed AS (
    SELECT id, antenna_id, timestamp,
           lead(antenna_id) OVER (PARTITION BY id ORDER BY timestamp, antenna_id) AS to_antenna,
           lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp, antenna_id) AS later
    FROM sent
)
SELECT antenna_id AS from_antenna, to_antenna, count(*) AS moves, count(DISTINCT id) AS users
FROM followed
WHERE to_antenna <> antenna_id AND later - timestamp <= 1800
GROUP BY 1, 2
