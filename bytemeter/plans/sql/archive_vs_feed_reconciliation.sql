-- Rows per UTC hour partition in the archive beside decoded feed rows of that hour.
WITH texts AS (
    SELECT *, decode(value) AS body FROM device_feed
),
checked AS (
    SELECT *,
        CASE
            WHEN value IS NULL THEN true
            WHEN NOT coalesce(json_valid(body), false) THEN true
            WHEN json_type(body) <> 'OBJECT' THEN true
            WHEN coalesce(json_type(body, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false) THEN true
            WHEN json_type(body, '$.timestamp') = 'UBIGINT'
                 AND TRY_CAST(CAST(json_extract(body, '$.timestamp') AS VARCHAR) AS BIGINT) IS NULL THEN true
            WHEN coalesce(json_type(body, '$.bytes') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false) THEN true
            WHEN json_type(body, '$.bytes') = 'UBIGINT'
                 AND TRY_CAST(CAST(json_extract(body, '$.bytes') AS VARCHAR) AS BIGINT) IS NULL THEN true
            WHEN coalesce(CAST(json_extract(body, '$.timestamp') AS BIGINT) NOT BETWEEN 0 AND 253402300799, false) THEN true
            ELSE false
        END AS rejected
    FROM texts
),
decoded AS (
    SELECT CAST(json_extract(body, '$.timestamp') AS BIGINT) AS timestamp,
           json_extract_string(body, '$.app') AS app,
           json_extract_string(body, '$.id') AS id,
           json_extract_string(body, '$.antenna_id') AS antenna_id,
           CAST(json_extract(body, '$.bytes') AS BIGINT) AS bytes
    FROM checked WHERE NOT rejected
),
feed_hours AS (
    SELECT CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER) AS year,
           CAST(month(make_timestamp(timestamp * 1000000)) AS INTEGER) AS month,
           CAST(day(make_timestamp(timestamp * 1000000)) AS INTEGER) AS day,
           CAST(hour(make_timestamp(timestamp * 1000000)) AS INTEGER) AS hour,
           count(*) AS feed_rows
    FROM decoded GROUP BY 1, 2, 3, 4
),
archive_hours AS (
    SELECT year, month, day, hour, count(*) AS archive_rows FROM usage_archive GROUP BY 1, 2, 3, 4
)
SELECT coalesce(a.year, f.year) AS year, coalesce(a.month, f.month) AS month,
       coalesce(a.day, f.day) AS day, coalesce(a.hour, f.hour) AS hour,
       coalesce(a.archive_rows, 0) AS archive_rows, coalesce(f.feed_rows, 0) AS feed_rows,
       coalesce(a.archive_rows, 0) - coalesce(f.feed_rows, 0) AS difference
FROM archive_hours a FULL OUTER JOIN feed_hours f
  ON a.year IS NOT DISTINCT FROM f.year AND a.month IS NOT DISTINCT FROM f.month
 AND a.day IS NOT DISTINCT FROM f.day AND a.hour IS NOT DISTINCT FROM f.hour
