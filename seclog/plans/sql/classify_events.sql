WITH unlabelled AS (FROM event_history), {{classified}}
SELECT event_ts, sourcetype, host, src_ip, user_name, http_status, uri, event,
       top_label, score, labels
FROM classified
