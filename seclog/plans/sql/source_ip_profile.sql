WITH visits AS (
    SELECT *, count(path) OVER (PARTITION BY src_ip, path) AS path_visits
    FROM (SELECT *, regexp_extract(uri, '^[^?]*') AS path FROM event_history)
)
SELECT src_ip, count(*) AS events, count(*) FILTER (http_status IN (401, 403, 429)) AS suspicious,
       count(DISTINCT user_name) AS users, count(DISTINCT host) AS hosts,
       count(DISTINCT path) AS paths, first(path ORDER BY path_visits DESC, path) AS top_path,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM visits WHERE src_ip IS NOT NULL GROUP BY src_ip
