SELECT *, rank() OVER (PARTITION BY user_name ORDER BY first_seen) - 1 AS earlier_addresses,
       count(*) OVER (PARTITION BY src_ip) - 1 AS other_users
FROM (SELECT user_name, src_ip, min(event_ts) AS first_seen FROM event_history
      WHERE http_status = 200
        AND user_name IS NOT NULL AND src_ip IS NOT NULL AND event_ts IS NOT NULL
      GROUP BY ALL)
QUALIFY first_seen >= min(first_seen) OVER (PARTITION BY user_name) + INTERVAL 168 HOUR
