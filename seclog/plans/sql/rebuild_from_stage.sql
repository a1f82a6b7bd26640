WITH {{staged}}, {{curated}}
SELECT event_ts::DATE AS event_date, sourcetype, count(*) AS events,
       count(*) FILTER (http_status IN (401, 403, 429)) AS suspicious,
       sum(bytes_out)::BIGINT AS bytes_out
FROM curated GROUP BY ALL
