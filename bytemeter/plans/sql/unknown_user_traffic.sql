-- Archive rows whose id is NULL or matches no user.
WITH users AS (
    SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
    FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(*) = 1
)
SELECT a.* FROM usage_archive a
WHERE a.id IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.id = a.id)
