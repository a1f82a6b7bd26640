WITH {{landed}}, {{curated}}
SELECT date_trunc('hour', event_ts) AS hr, http_status, count(*) AS cnt,
       if(count(DISTINCT origin) = 2, 'updated', min(origin)) AS outcome
FROM (SELECT event_ts, http_status, 'kept' AS origin FROM event_history
      UNION ALL SELECT event_ts, http_status, 'inserted' FROM curated)
WHERE http_status IN (401, 403, 429) GROUP BY ALL
