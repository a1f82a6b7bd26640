WITH {{staged}}
SELECT filename, row_number, document IS NOT NULL AS is_valid,
       CASE WHEN json_type(document, '$.event') = 'VARCHAR' THEN document ->> '$.event' END AS event
FROM parsed
