SELECT src_ip, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS events,
       count(*) FILTER (http_status = 429) AS throttled
FROM (SELECT *, date_trunc('minute', event_ts) - to_minutes(unnest(range(5))) AS window_start
      FROM event_history WHERE src_ip IS NOT NULL AND event_ts IS NOT NULL)
GROUP BY ALL HAVING events >= 20
