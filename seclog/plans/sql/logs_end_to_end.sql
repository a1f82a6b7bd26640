WITH unlabelled AS (
    SELECT * REPLACE (try_cast(http_status AS DECIMAL(10, 0))::BIGINT AS http_status),
           make_timestamp(try_cast(time_epoch AS DECIMAL(10, 0))::BIGINT * 1000000) AS event_ts
    FROM source_events
),
{{overview}}
