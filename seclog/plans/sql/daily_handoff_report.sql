WITH unlabelled AS (SELECT *, event_ts::DATE AS day FROM event_history WHERE event_ts IS NOT NULL),
{{classified}},
threats AS (
    SELECT *, date_trunc('hour', event_ts) AS hr FROM classified WHERE top_label <> 'benign'
)
SELECT event_date, events,
       (SELECT count(*) FROM threats WHERE day = event_date) AS threats,
       (SELECT top_label FROM threats WHERE day = event_date
        GROUP BY 1 ORDER BY count(top_label) DESC, 1 LIMIT 1) AS top_label,
       (SELECT src_ip FROM threats WHERE day = event_date
        GROUP BY 1 ORDER BY count(src_ip) DESC, 1 LIMIT 1) AS top_src_ip,
       (SELECT user_name FROM threats WHERE day = event_date
        GROUP BY 1 ORDER BY count(user_name) DESC, 1 LIMIT 1) AS top_user,
       (SELECT host FROM threats WHERE day = event_date
        GROUP BY 1 ORDER BY count(host) DESC, 1 LIMIT 1) AS top_host,
       (SELECT hr FROM threats WHERE day = event_date
        GROUP BY 1 ORDER BY count(hr) DESC, 1 LIMIT 1) AS peak_hour
FROM (SELECT day AS event_date, count(*) AS events FROM unlabelled GROUP BY day)
