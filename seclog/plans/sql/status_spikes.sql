WITH hourly AS (SELECT date_trunc('hour', event_ts) AS hr, http_status FROM event_history),
grid AS (
    SELECT hr, unnest([401, 403, 429])::BIGINT AS http_status
    FROM (SELECT unnest(generate_series(min(hr), max(hr), INTERVAL 1 HOUR)) AS hr FROM hourly)
),
trend AS (
    SELECT hr, http_status, count(hourly.hr) AS cnt
    FROM grid LEFT JOIN hourly USING (hr, http_status) GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER day = 24 THEN (sum(cnt) OVER day)::BIGINT END AS prior_24h,
       coalesce(8 * cnt > prior_24h, false) AS is_spike
FROM trend
WINDOW day AS (PARTITION BY http_status ORDER BY hr ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
