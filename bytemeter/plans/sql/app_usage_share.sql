-- Each app's bytes and share of all known users' bytes, per archived hour.
WITH users AS (
    SELECT id FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(*) = 1
),
totals AS (
    SELECT a.timestamp - ((a.timestamp % 3600) + 3600) % 3600 AS start, a.app, sum(a.bytes) AS bytes
    FROM usage_archive a JOIN users u ON a.id = u.id
    WHERE a.year IS NOT NULL AND a.month IS NOT NULL AND a.day IS NOT NULL AND a.hour IS NOT NULL
      AND a.timestamp IS NOT NULL
    GROUP BY 1, 2
),
hours AS (SELECT start, sum(bytes) AS whole FROM totals GROUP BY start)
SELECT make_timestamp(start * 1000000) AS timestamp, app, CAST(bytes AS BIGINT) AS bytes,
       CASE WHEN whole > 0 THEN CAST(bytes AS DOUBLE) / CAST(whole AS DOUBLE) END AS share
FROM totals JOIN hours USING (start)
