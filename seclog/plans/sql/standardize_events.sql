WITH folded AS (
    SELECT event_ts,
           nullif(lower(regexp_replace(COLUMNS('sourcetype|host|user_name|src_ip|severity'),
                                       '^[[:space:]]+|[[:space:]]+$', '', 'g')), '') AS '\0'
    FROM event_history
)
SELECT event_ts, sourcetype, host, user_name,
       CASE WHEN regexp_full_match('.' || src_ip,
                                   '(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]\d|\d)){4}(:\d+)?')
            THEN split_part(src_ip, ':', 1)
            WHEN regexp_full_match(src_ip, '[0-9a-f:]*') AND src_ip LIKE '%:%:%' THEN src_ip
       END AS src_ip,
       if(severity IN ('high', 'medium', 'low'), severity, 'unknown') AS severity,
       CASE severity WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 ELSE 0 END
           AS severity_rank
FROM folded
