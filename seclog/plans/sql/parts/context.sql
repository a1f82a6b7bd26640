(event || ' | status=' || http_status || ' | uri=' || uri || ' | sourcetype=' || sourcetype
       || ' | action=' || action || ' | severity=' || severity)
