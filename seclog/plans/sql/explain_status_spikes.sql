WITH spikes AS (
    SELECT hr, http_status, 24 * cnt - prior_24h AS whole_rise
    FROM ({{query status_spikes}}) WHERE is_spike
),
mentions AS (
    SELECT event_ts, http_status,
           unnest(['src_ip', 'user_name', 'host', 'sourcetype']) AS field_name,
           unnest([src_ip, user_name, host, sourcetype]) AS field_value
    FROM event_history
),
rises AS (
    SELECT hr, s.http_status, whole_rise, field_name, field_value,
           count(*) FILTER (event_ts >= hr) AS cnt, count(*) FILTER (event_ts < hr) AS prior_24h
    FROM spikes AS s JOIN mentions AS m ON m.http_status = s.http_status
         AND event_ts >= hr - INTERVAL 24 HOUR AND event_ts < hr + INTERVAL 1 HOUR
    GROUP BY ALL HAVING 24 * cnt > prior_24h
)
SELECT hr, http_status, field_name,
       (row_number() OVER (PARTITION BY hr, http_status, field_name
                           ORDER BY 24 * cnt - prior_24h DESC, field_value NULLS LAST))::INT AS place,
       field_value, cnt, prior_24h, (24 * cnt - prior_24h) / whole_rise AS share_of_rise
FROM rises QUALIFY place <= 3
