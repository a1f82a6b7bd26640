WITH spelled AS (
    SELECT src_ip AS address FROM event_history
    UNION SELECT split_part(cidr, '/', 1) FROM ip_watchlist
),
binary_digits AS (
    SELECT address, array_to_string([printf('%08b', try_cast(octet AS INTEGER))
                                     FOR octet IN string_split(address, '.')], '') AS digits
    FROM spelled
    WHERE regexp_full_match('.' || address, '(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]\d|\d)){4}')
),
ranges AS (
    SELECT ip_watchlist.*, digits,
           if(cidr = address, 32, try_cast(regexp_extract(cidr, '^[^/]*/(\d+)$', 1) AS INTEGER))
               AS bits
    FROM ip_watchlist JOIN binary_digits ON address = split_part(cidr, '/', 1)
)
SELECT entry_id, cidr, category, count(*) AS events, count(DISTINCT src_ip) AS addresses,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM ranges
JOIN binary_digits AS caller ON bits <= 32 AND starts_with(caller.digits, left(ranges.digits, bits))
JOIN event_history ON src_ip = caller.address
WHERE event_ts >= listed_ts AND (expires_ts IS NULL OR event_ts < expires_ts)
GROUP BY ALL
