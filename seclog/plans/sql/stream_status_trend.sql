WITH {{landed}}, {{curated}}
SELECT date_trunc('hour', event_ts) AS hr, http_status, count(*) AS cnt
FROM curated WHERE http_status IN (401, 403, 429) GROUP BY ALL
