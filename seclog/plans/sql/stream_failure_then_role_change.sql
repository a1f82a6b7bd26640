SELECT DISTINCT user_name, f.event_ts AS failure_ts, f.src_ip AS failure_ip,
                c.event_ts AS change_ts, c.src_ip AS change_ip
FROM event_history AS f JOIN event_history AS c USING (user_name)
WHERE f.action = 'sign_in' AND f.http_status = 401 AND c.action = 'role_change'
  AND f.event_ts < c.event_ts AND f.event_ts >= c.event_ts - INTERVAL 900 SECOND
