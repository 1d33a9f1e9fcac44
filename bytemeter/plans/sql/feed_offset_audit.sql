-- Offset range, offsets never delivered and extra deliveries per topic partition.
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM device_feed GROUP BY topic, "partition"
