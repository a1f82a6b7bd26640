SELECT row_number() OVER (ORDER BY count(*) DESC, src_ip NULLS LAST)::INTEGER AS place,
       src_ip, count(*) AS events, max(event_ts) AS last_seen
FROM event_history GROUP BY src_ip QUALIFY place <= 20
