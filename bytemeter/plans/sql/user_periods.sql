-- Each user's details with the period in which they were in force.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, changed_at ORDER BY change_no DESC) AS place
    FROM subscriber_changes WHERE id IS NOT NULL
),
compared AS (
    SELECT *, lag(change_no) OVER w AS earlier,
           lag(name) OVER w IS NOT DISTINCT FROM name
           AND lag(email) OVER w IS NOT DISTINCT FROM email
           AND lag(quota) OVER w IS NOT DISTINCT FROM quota AS same
    FROM ranked WHERE place = 1
    WINDOW w AS (PARTITION BY id ORDER BY changed_at)
)
SELECT id, name, email, quota, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to
FROM compared
WHERE earlier IS NULL OR NOT same
