event_ts, index_name, sourcetype, host, source, event, src_ip, user_name, action,
       http_status, uri, bytes_out, latency_ms, severity
