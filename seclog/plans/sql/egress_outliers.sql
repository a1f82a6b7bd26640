SELECT *, median(day_bytes) OVER account AS median_bytes, count(*) OVER account AS active_days
FROM (SELECT user_name, event_ts::DATE AS event_date, sum(bytes_out)::BIGINT AS day_bytes
      FROM event_history
      WHERE user_name IS NOT NULL AND event_ts IS NOT NULL AND bytes_out IS NOT NULL GROUP BY ALL)
WINDOW account AS (PARTITION BY user_name)
QUALIFY day_bytes > 10 * median_bytes
