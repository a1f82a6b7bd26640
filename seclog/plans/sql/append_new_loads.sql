WITH {{landed}}, {{curated}},
runs AS (
    SELECT *, 2 * epoch_us(ingest_ts)
              <= epoch_us(min(ingest_ts) OVER ()) + epoch_us(max(ingest_ts) OVER ()) AS is_first
    FROM curated
)
SELECT event_ts::DATE AS event_date, count(*) FILTER (is_first) AS first_run,
       count(*) FILTER (NOT is_first) AS second_run, count(*) AS events,
       sum(bytes_out)::BIGINT AS bytes_out
FROM runs GROUP BY ALL
