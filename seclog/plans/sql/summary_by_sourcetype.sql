WITH lines AS (SELECT sourcetype AS scope, event AS line FROM event_history),
{{digests}}
SELECT scope AS sourcetype, events, patterns, summary FROM digests ORDER BY scope
