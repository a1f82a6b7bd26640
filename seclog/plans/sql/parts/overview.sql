-- The lines of the counting reports over `unlabelled`.
{{classified}}
SELECT 'status_trend' AS report, http_status::VARCHAR AS item,
       date_trunc('hour', event_ts) AS hr, count(*) AS cnt
FROM unlabelled WHERE http_status IN (401, 403, 429) GROUP BY ALL
UNION ALL SELECT 'raw_rows', NULL, NULL, count(*) FROM unlabelled
UNION ALL SELECT 'curated_rows', NULL, NULL, count(*) FROM unlabelled
UNION ALL SELECT 'sourcetype', sourcetype, NULL, count(*) FROM unlabelled GROUP BY sourcetype
UNION ALL SELECT 'threat_mix', top_label, NULL, count(*) FROM classified GROUP BY top_label
UNION ALL (SELECT 'top_ip', src_ip, NULL, count(*) FROM unlabelled GROUP BY src_ip
           ORDER BY count(*) DESC, src_ip NULLS LAST LIMIT 20)
