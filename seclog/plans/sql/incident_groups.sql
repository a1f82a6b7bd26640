WITH RECURSIVE linking AS (FROM event_history WHERE http_status IN (401, 403, 429)), {{links}},
members (node, smallest) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.smallest)
    FROM members AS changed JOIN links ON a = changed.node
    JOIN recurring.members AS known ON known.node = b AND changed.smallest < known.smallest
    GROUP BY b
)
SELECT split_part(node, ':', 1) AS kind, node[instr(node, ':') + 1:] AS name,
       smallest[4:] AS group_ip,
       count(*) FILTER (kind = 'ip') OVER (PARTITION BY smallest) AS group_addresses,
       count(*) FILTER (kind = 'user') OVER (PARTITION BY smallest) AS group_users
FROM members
