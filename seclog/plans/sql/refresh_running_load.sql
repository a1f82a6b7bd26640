WITH {{staged}}
SELECT filename, row_number() OVER (PARTITION BY filename ORDER BY ingest_ts) AS load_number,
       false AS is_new, count(*) AS rows_recorded, count(*) AS rows_landed
FROM landed_events GROUP BY filename, ingest_ts
UNION ALL
SELECT filename, 1, true, count(*), count(*)
FROM parsed WHERE filename NOT IN (SELECT filename FROM landed_events) GROUP BY filename
