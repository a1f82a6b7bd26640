WITH lines AS (
    SELECT 'all' AS scope, {{log_line}} AS line FROM event_history UNION ALL SELECT 'all', NULL
),
{{digests}}
SELECT events, patterns, summary AS incident_summary FROM digests
