WITH {{staged}}
SELECT filename, if(count(document) < count(*), 'rejected', 'loaded') AS state,
       count(*) AS documents, count(*) - count(document) AS malformed,
       min(row_number) FILTER (document IS NULL) AS first_bad_row,
       if(state = 'loaded', count(*), 0) AS rows_loaded
FROM parsed GROUP BY filename
