-- Periods of six hours or more between two messages of an antenna, or since its last one.
WITH heard AS (
    SELECT antenna_id, timestamp FROM usage_archive
    WHERE antenna_id IS NOT NULL AND timestamp BETWEEN 0 AND 253402300799
),
followed AS (
    SELECT antenna_id, timestamp, lead(timestamp) OVER (PARTITION BY antenna_id ORDER BY timestamp) AS later FROM heard
),
measured AS (
    SELECT *, coalesce(later, (SELECT max(timestamp) FROM heard)) - timestamp AS seconds FROM followed
)
SELECT antenna_id, make_timestamp(timestamp * 1000000) AS silent_from,
       make_timestamp(later * 1000000) AS silent_until, seconds
FROM measured
WHERE seconds >= 21600
