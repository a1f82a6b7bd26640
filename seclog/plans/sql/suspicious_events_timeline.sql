SELECT row_number() OVER (ORDER BY event_ts DESC, src_ip, user_name, host, http_status, uri, event)
           AS seq,
       event_ts, src_ip, user_name, host, http_status, uri, event
FROM event_history WHERE http_status IN (401, 403, 429)
