WITH logged AS (
    SELECT lower(host) AS name, event_ts,
           lag(event_ts) OVER (PARTITION BY lower(host) ORDER BY event_ts) AS previous,
           nullif(epoch_us(event_ts) - epoch_us(previous), 0) AS gap
    FROM event_history WHERE host IS NOT NULL AND event_ts IS NOT NULL
)
SELECT name AS host, known IS NOT NULL AS in_inventory, count(event_ts) AS events,
       max(event_ts) AS last_seen, max(gap) // 1000000 AS longest_gap_s,
       first(previous ORDER BY gap DESC, previous) FILTER (gap > 0) AS gap_start
FROM logged
FULL JOIN (SELECT DISTINCT lower(host) AS name, true AS known FROM host_inventory) USING (name)
GROUP BY ALL
