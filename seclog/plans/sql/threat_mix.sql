WITH unlabelled AS (FROM event_history), {{classified}}
SELECT top_label AS label, count(*) AS cnt FROM classified GROUP BY ALL
