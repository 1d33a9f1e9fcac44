-- One archived hour joined to the users whose provisioning rows agree.
WITH users AS (
    SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
    FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(*) = 1
),
hour_slice AS (
    SELECT * FROM usage_archive WHERE year = 2024 AND month = 3 AND day = 5 AND hour = 18
)
SELECT s.*, u.name, u.email, u.quota FROM hour_slice s JOIN users u ON s.id = u.id
