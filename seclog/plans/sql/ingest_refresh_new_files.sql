WITH {{staged}}
SELECT filename, false AS is_new, count(*) AS n_rows, count(*) - count(raw) AS null_rows,
       max(row_number) AS last_row
FROM landed_events GROUP BY filename
UNION ALL
SELECT filename, true, count(*), count(*) - count(document), max(row_number)
FROM parsed WHERE filename NOT IN (SELECT filename FROM landed_events) GROUP BY filename
