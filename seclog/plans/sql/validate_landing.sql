WITH {{landed}}
SELECT count(*) AS raw_rows, count(DISTINCT filename) AS files,
       count(DISTINCT (filename, ingest_ts)) AS loads,
       (SELECT count(*) FROM (SELECT filename FROM landed_events GROUP BY filename
                              HAVING count(DISTINCT ingest_ts) > 1)) AS reloaded_files,
       count(*) FILTER (json_type(document) IS DISTINCT FROM 'OBJECT') AS unusable_rows
FROM parsed
