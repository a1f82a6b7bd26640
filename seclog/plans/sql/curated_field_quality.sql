SELECT sourcetype, column_name, count(*) AS events, count(*) - count(value) AS null_values,
       count(*) FILTER (regexp_full_match(value, '[[:space:]]*')) AS blank_values,
       count(DISTINCT value) AS distinct_values
FROM (SELECT COLUMNS(*)::VARCHAR FROM event_history)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE sourcetype)))
GROUP BY ALL
