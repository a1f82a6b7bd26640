WITH unlabelled AS (FROM event_history), {{classified}},
patterns AS (
    SELECT top_label AS label,
           regexp_replace(regexp_replace(event, '\d{1,3}(\.\d{1,3}){3}', '<ip>', 'g'),
                          'user=[^[:space:]]+', 'user=<user>', 'g') AS pattern,
           count(*) AS events, count(DISTINCT src_ip) AS addresses,
           count(DISTINCT user_name) AS users
    FROM classified WHERE top_label IS NOT NULL GROUP BY ALL
)
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY events DESC, pattern)::INTEGER AS place,
       pattern, events, addresses, users
FROM patterns QUALIFY place <= 5
