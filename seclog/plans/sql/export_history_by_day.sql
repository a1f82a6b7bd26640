SELECT event_ts::DATE AS event_date, index_name, count(*) AS documents,
       floor(epoch(min(event_ts)))::BIGINT AS first_time,
       floor(epoch(max(event_ts)))::BIGINT AS last_time, count(user_name) AS with_user
FROM event_history GROUP BY ALL
