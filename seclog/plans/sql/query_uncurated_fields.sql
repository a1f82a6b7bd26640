WITH {{landed}},
picked AS (
    SELECT document -> '$.fields.geo.zone' AS zone, document -> '$.tags[0]' AS first_tag,
           document -> '$.fields.hops[0].via' AS first_hop, document -> '$.fields.geo.asn' AS asn,
           list_sum([ms::BIGINT FOR ms IN json_extract(document, '$.fields.hops[*].ms')
                     IF json_type(ms) LIKE '%BIGINT']) AS ms
    FROM parsed WHERE json_type(document) = 'OBJECT'
)
SELECT CASE WHEN json_type(COLUMNS('zone|first_.*')) = 'VARCHAR'
            THEN COLUMNS('zone|first_.*') ->> '$' END AS '\0',
       count(*) AS events, count(DISTINCT asn) FILTER (json_type(asn) LIKE '%BIGINT') AS networks,
       coalesce(sum(ms), 0)::BIGINT AS hop_ms
FROM picked GROUP BY ALL
