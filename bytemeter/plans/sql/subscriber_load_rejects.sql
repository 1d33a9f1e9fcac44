-- Provisioning rows with a NULL id or an id given conflicting details.
WITH ambiguous AS (
    SELECT id FROM (SELECT DISTINCT id, name, email, quota FROM subscribers WHERE id IS NOT NULL)
    GROUP BY id HAVING count(*) > 1
)
SELECT id, name, email, quota FROM subscribers
WHERE id IS NULL OR id IN (SELECT id FROM ambiguous)
