WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY src_ip ORDER BY event_ts)
                         + INTERVAL 300 SECOND AS is_break
    FROM event_history
    WHERE http_status IN (401, 403, 429) AND src_ip IS NOT NULL AND event_ts IS NOT NULL
)
SELECT src_ip, min(event_ts) AS burst_start, max(event_ts) AS burst_end, count(*) AS events,
       count(*) FILTER (http_status = 429) AS throttled
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY src_ip ORDER BY event_ts) AS breaks
      FROM marked)
GROUP BY src_ip, breaks
