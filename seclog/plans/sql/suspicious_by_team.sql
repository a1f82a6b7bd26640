WITH records AS (
    FROM host_inventory
    QUALIFY record_id = max(record_id) OVER (PARTITION BY lower(host), valid_from)
)
SELECT record_id IS NOT NULL AS is_matched, team, environment, count(*) AS events,
       count(*) FILTER (http_status IN (401, 403, 429)) AS suspicious,
       count(DISTINCT lower(e.host)) AS hosts
FROM event_history AS e
ASOF LEFT JOIN records AS r ON lower(e.host) = lower(r.host) AND e.event_ts >= r.valid_from
GROUP BY ALL
