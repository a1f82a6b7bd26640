SELECT event_ts::DATE AS event_date, index_name,
       if(event_date < (SELECT max(event_ts)::DATE - 29 FROM event_history), 'totals', 'detail')
           AS tier,
       count(*) AS events, sum(bytes_out)::BIGINT AS bytes_out
FROM event_history GROUP BY ALL
