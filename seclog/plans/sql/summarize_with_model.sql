WITH words AS (
    SELECT DISTINCT sourcetype, unnest(regexp_extract_all(event, '[A-Za-z0-9]+')) AS word
    FROM event_history
)
SELECT sourcetype, count(event) AS messages,
       CASE WHEN count(event) > 0 THEN (
           SELECT coalesce(array_to_string(min(word, 10), ' '), '') FROM words
           WHERE words.sourcetype IS NOT DISTINCT FROM event_history.sourcetype
             AND length(word) BETWEEN 4 AND 40
       ) END AS summary
FROM event_history GROUP BY sourcetype
