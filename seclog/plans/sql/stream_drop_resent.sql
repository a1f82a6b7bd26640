SELECT DISTINCT * FROM event_history
