-- Archive rows filed under the UTC hour 2024-03-05T18:00Z.
SELECT * FROM usage_archive WHERE year = 2024 AND month = 3 AND day = 5 AND hour = 18
