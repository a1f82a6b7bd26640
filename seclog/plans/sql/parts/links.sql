-- Both directions of every link between an address and a user in `linking`.
pairs AS (
    SELECT DISTINCT 'ip:' || src_ip AS a, 'user:' || user_name AS b FROM linking
    WHERE src_ip IS NOT NULL AND user_name IS NOT NULL
),
links AS (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs)
