-- `texts` with `document`: its `raw` as JSON, or null unless that is strictly valid.
parsed AS (
    SELECT * EXCLUDE (lenient),
           CASE WHEN (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(lenient))
                 AND NOT regexp_matches(
                     regexp_replace(raw, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN lenient END AS document
    FROM (SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS lenient FROM texts)
)
