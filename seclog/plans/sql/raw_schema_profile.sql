WITH RECURSIVE {{landed}},
nodes AS (
    SELECT filename, ingest_ts, row_number, '$' AS path, document AS node
    FROM parsed WHERE document IS NOT NULL
    UNION ALL
    SELECT filename, ingest_ts, row_number,
           nodes.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
           coalesce(child.value, 'null')
    FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT (filename, ingest_ts, row_number)) AS documents,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM nodes GROUP BY ALL
