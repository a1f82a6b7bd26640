WITH label_list (place, label) AS (
    VALUES (1, 'other'), (2, 'payment_fraud'), (3, 'charge_refund'), (4, 'session_closed'),
           (5, 'upstream_worker')
),
lexicon AS (
    SELECT place, label, coalesce(weight, 1) AS weight,
           unnest(if(phrase IS NULL, string_split(label, '_'), [phrase])) AS term
    FROM label_list LEFT JOIN threat_phrases USING (label)
),
verdicts AS (
    SELECT event, label FROM (SELECT DISTINCT event FROM event_history), lexicon
    GROUP BY event, label, place
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event
        ORDER BY sum(if(contains(lower(event), lower(term)), weight, 0)) DESC, place)
)
SELECT sourcetype, label, count(*) AS cnt
FROM event_history LEFT JOIN verdicts USING (event) GROUP BY ALL
