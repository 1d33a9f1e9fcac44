-- Archive rows with a NULL partition column.
SELECT * FROM usage_archive
WHERE year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL
