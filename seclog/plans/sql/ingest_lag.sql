WITH {{landed}}, {{curated}},
lags AS (SELECT sourcetype, epoch_us(ingest_ts) - epoch_us(event_ts) AS lag FROM curated)
SELECT sourcetype, count(*) AS events,
       sum(lag) / 1e6 / count(*) AS mean_lag_s, max(lag) / 1e6 AS max_lag_s,
       count(*) FILTER (lag > 3600e6) AS late_events, count(*) FILTER (lag < 0) AS early_events
FROM lags WHERE lag IS NOT NULL GROUP BY ALL
