WITH calls AS (
    SELECT *, (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER pair))::HUGEINT AS gap
    FROM (SELECT DISTINCT src_ip, host, event_ts FROM event_history)
    WHERE src_ip IS NOT NULL AND host IS NOT NULL AND event_ts IS NOT NULL
    WINDOW pair AS (PARTITION BY src_ip, host ORDER BY event_ts)
)
SELECT src_ip, host, count(gap) AS gaps, sum(gap) / 1e6 / gaps AS mean_gap_s,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM calls GROUP BY ALL
HAVING gaps >= 10 AND gaps * sum(gap * gap) - sum(gap) * sum(gap) <= sum(gap) * sum(gap) // 100
