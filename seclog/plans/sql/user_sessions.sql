WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_name ORDER BY event_ts)
                         + INTERVAL 1800 SECOND AS is_break
    FROM event_history WHERE user_name IS NOT NULL AND event_ts IS NOT NULL
)
SELECT user_name, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (http_status IN (401, 403, 429)) AS suspicious,
       count(DISTINCT src_ip) AS addresses, sum(bytes_out)::BIGINT AS bytes_out
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY user_name ORDER BY event_ts) AS breaks
      FROM marked)
GROUP BY user_name, breaks
