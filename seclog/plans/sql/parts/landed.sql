texts AS (FROM landed_events),
{{parsed}}
