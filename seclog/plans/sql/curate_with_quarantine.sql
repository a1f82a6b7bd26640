WITH {{landed}}, {{curated}}
SELECT ingest_ts, filename, row_number,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object' ELSE concat_ws(',',
           CASE WHEN json_type(time_json) <> 'NULL' AND time IS NULL THEN 'time' END,
           CASE WHEN json_type(http_status_json) <> 'NULL' AND http_status IS NULL
                THEN 'http_status' END,
           CASE WHEN json_type(bytes_out_json) <> 'NULL' AND bytes_out IS NULL THEN 'bytes_out' END,
           CASE WHEN json_type(latency_ms_json) <> 'NULL' AND latency_ms IS NULL
                THEN 'latency_ms' END
       ) END AS reasons,
       raw
FROM curated WHERE reasons <> ''
