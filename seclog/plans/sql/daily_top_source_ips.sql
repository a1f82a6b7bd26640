WITH daily AS (
    SELECT event_ts::DATE AS event_date, src_ip, count(*) AS events
    FROM event_history WHERE event_ts IS NOT NULL AND src_ip IS NOT NULL GROUP BY ALL
)
SELECT today.event_date,
       row_number() OVER (PARTITION BY today.event_date
                          ORDER BY today.events DESC, today.src_ip)::INTEGER AS place,
       today.src_ip, today.events, coalesce(yesterday.events, 0) AS previous_events
FROM daily AS today LEFT JOIN daily AS yesterday
     ON yesterday.src_ip = today.src_ip AND yesterday.event_date = today.event_date - 1
QUALIFY place <= 20
