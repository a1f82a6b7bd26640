WITH sign_ins AS (FROM event_history WHERE action = 'sign_in')
SELECT s.user_name, s.event_ts AS success_ts, s.src_ip, count(*) AS failures,
       count(DISTINCT f.src_ip) AS failure_ips, min(f.event_ts) AS first_failure_ts
FROM (SELECT DISTINCT user_name, event_ts, src_ip FROM sign_ins WHERE http_status = 200) AS s
JOIN sign_ins AS f ON f.http_status = 401 AND f.user_name = s.user_name
     AND f.event_ts >= s.event_ts - INTERVAL 600 SECOND AND f.event_ts < s.event_ts
GROUP BY ALL HAVING failures >= 5
