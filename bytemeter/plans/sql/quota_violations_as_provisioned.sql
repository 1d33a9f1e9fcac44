-- The quota report of every archived hour, each judged by the last change before its end.
WITH usage AS (
    SELECT id, timestamp - ((timestamp % 3600) + 3600) % 3600 AS start, sum(bytes) AS bytes
    FROM usage_archive
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY 1, 2
),
judged AS (
    SELECT u.id, u.start, any_value(u.bytes) AS bytes,
           max(struct_pack(at := c.changed_at, no := c.change_no, email := c.email, quota := c.quota)) AS last
    FROM usage u JOIN subscriber_changes c
      ON u.id = c.id AND epoch_us(c.changed_at) < (u.start + 3600) * 1000000
    GROUP BY u.id, u.start
)
SELECT last.email AS email, CAST(sum(bytes) AS BIGINT) AS usage, last.quota AS quota,
       make_timestamp(start * 1000000) AS timestamp
FROM judged
GROUP BY last.email, last.quota, start
HAVING sum(bytes) > last.quota
