SELECT *, count(*) AS copies FROM event_history GROUP BY ALL
