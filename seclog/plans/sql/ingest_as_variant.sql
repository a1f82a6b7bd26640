WITH {{staged}}, {{curated}}
SELECT sourcetype, count(*) AS cnt FROM curated GROUP BY ALL ORDER BY cnt DESC
