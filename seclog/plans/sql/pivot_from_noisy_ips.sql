WITH RECURSIVE linking AS (FROM event_history), {{links}},
seeds AS (
    SELECT src_ip FROM event_history
    WHERE http_status IN (401, 403, 429) AND src_ip IS NOT NULL AND user_name IS NOT NULL
    GROUP BY src_ip ORDER BY count(*) DESC, src_ip LIMIT 20
),
reached (node, hops, seed_ip) USING KEY (node) AS (
    SELECT 'ip:' || src_ip, 0, src_ip FROM seeds
    UNION ALL
    SELECT b, min(hops) + 1, min(seed_ip) FROM reached JOIN links ON a = node
    WHERE b NOT IN (SELECT node FROM recurring.reached) GROUP BY b
)
SELECT split_part(node, ':', 1) AS kind, node[instr(node, ':') + 1:] AS name, hops, seed_ip
FROM reached
