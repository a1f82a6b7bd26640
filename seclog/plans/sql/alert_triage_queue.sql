WITH found (detection, address, account, alert_ts) AS (
    SELECT 'guessing_then_success', src_ip, user_name, success_ts
    FROM ({{query guessing_then_success}})
    UNION ALL SELECT 'stream_failure_then_role_change', change_ip, user_name, change_ts
    FROM ({{query stream_failure_then_role_change}})
    UNION ALL SELECT 'new_user_addresses', src_ip, user_name, first_seen
    FROM ({{query new_user_addresses}})
    UNION ALL SELECT 'password_spray', src_ip, NULL, hr FROM ({{query password_spray}})
    UNION ALL SELECT 'beaconing_pairs', src_ip, NULL, last_seen FROM ({{query beaconing_pairs}})
    UNION ALL SELECT 'stream_rate_alerts', src_ip, NULL, window_start
    FROM ({{query stream_rate_alerts}})
    UNION ALL SELECT 'egress_outliers', NULL, user_name, event_date::TIMESTAMP
    FROM ({{query egress_outliers}})
),
suspects AS (
    SELECT alert_ts::DATE AS alert_date, kind, name,
           list_sort(list(DISTINCT detection)) AS detections,
           count(*) AS alerts, min(alert_ts) AS first_alert_ts
    FROM (SELECT *, unnest(['ip', 'user']) AS kind, unnest([address, account]) AS name FROM found)
    WHERE name IS NOT NULL GROUP BY ALL
)
SELECT alert_date,
       row_number() OVER (PARTITION BY alert_date
                          ORDER BY len(detections) DESC, alerts DESC, kind, name) AS place,
       * EXCLUDE (alert_date)
FROM suspects
