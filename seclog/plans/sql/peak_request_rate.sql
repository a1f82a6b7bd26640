SELECT src_ip, max(rate) AS peak_events, first(event_ts ORDER BY rate DESC, event_ts) AS peak_ts
FROM (SELECT src_ip, event_ts,
             count(*) OVER (PARTITION BY src_ip ORDER BY epoch_us(event_ts)
                            RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
      FROM event_history WHERE src_ip IS NOT NULL AND event_ts IS NOT NULL)
GROUP BY src_ip
