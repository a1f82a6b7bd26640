('[' || strftime(event_ts, '%Y-%m-%d %H:%M:%S.%g') || '] ' || sourcetype
     || ' status=' || http_status || ' user=' || user_name || ' ip=' || src_ip || ' ' || event)
