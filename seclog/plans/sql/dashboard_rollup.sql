SELECT grouping(event_date, sourcetype, severity)::INTEGER AS rolled_up,
       event_date, sourcetype, severity, count(*) AS events,
       count(*) FILTER (http_status IN (401, 403, 429)) AS suspicious,
       count(DISTINCT user_name) AS users, sum(bytes_out)::BIGINT AS bytes_out,
       sum(latency_ms) / count(latency_ms) AS mean_latency_ms
FROM (SELECT *, event_ts::DATE AS event_date FROM event_history)
GROUP BY CUBE (event_date, sourcetype, severity) HAVING count(*) > 0
