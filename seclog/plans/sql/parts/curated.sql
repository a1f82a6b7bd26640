-- `parsed` with the 14 curated columns. Columns named *_json keep the unconverted numbers.
picked AS (
    SELECT *,
           document -> '$.time' AS time_json,
           document -> '$.fields.http_status' AS http_status_json,
           document -> '$.fields.bytes_out' AS bytes_out_json,
           document -> '$.fields.latency_ms' AS latency_ms_json,
           document -> '$.index' AS index_name_text,
           document -> '$.sourcetype' AS sourcetype_text,
           document -> '$.host' AS host_text,
           document -> '$.source' AS source_text,
           document -> '$.event' AS event_text,
           document -> '$.fields.src_ip' AS src_ip_text,
           document -> '$.fields.user' AS user_name_text,
           document -> '$.fields.action' AS action_text,
           document -> '$.fields.uri' AS uri_text,
           document -> '$.fields.severity' AS severity_text
    FROM parsed
),
converted AS (
    SELECT *,
           json_normalize(COLUMNS('(.*)_text')) ->> '$' AS '\1',
           CASE WHEN regexp_matches(COLUMNS('(.*)_json'), '^(-?\d|"-?\d+(\.\d+)?"$)')
                THEN try_cast(COLUMNS('(.*)_json') ->> '$' AS DECIMAL(10, 0))::BIGINT
           END AS '\1'
    FROM picked
),
curated AS (SELECT *, make_timestamp(time * 1000000) AS event_ts FROM converted)
