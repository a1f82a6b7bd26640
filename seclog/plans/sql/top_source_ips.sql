SELECT src_ip, count(*) AS events FROM event_history GROUP BY ALL
ORDER BY events DESC, src_ip NULLS LAST LIMIT 20
