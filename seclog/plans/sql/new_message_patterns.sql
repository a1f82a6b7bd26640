WITH taken AS (FROM event_history WHERE event IS NOT NULL AND event_ts IS NOT NULL)
SELECT coalesce(array_to_string([if(regexp_matches(word, '[0-9]'), '<*>', word)
                                 FOR word IN regexp_extract_all(event, '[^[:space:]]+')], ' '), '')
           AS pattern,
       count(*) AS events, count(DISTINCT host) AS hosts,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       min(event_ts)::DATE = (SELECT max(event_ts)::DATE FROM taken) AS is_new
FROM taken GROUP BY pattern
