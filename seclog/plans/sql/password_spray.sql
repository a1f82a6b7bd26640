SELECT src_ip, date_trunc('hour', event_ts) AS hr,
       count(DISTINCT user_name) FILTER (http_status = 401) AS failed_users,
       count(*) FILTER (http_status = 401) AS failures,
       count(DISTINCT user_name) FILTER (http_status = 200) AS entered_users
FROM event_history
WHERE action = 'sign_in' AND src_ip IS NOT NULL AND user_name IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL HAVING failed_users >= 10
