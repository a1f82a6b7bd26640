WITH unlabelled AS (FROM event_history), {{classified}}
SELECT date_trunc('hour', event_ts) AS hr, top_label AS label, count(*) AS cnt
FROM classified GROUP BY ALL
