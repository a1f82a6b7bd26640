WITH counts AS (
    SELECT split_part(word, '=', 1) AS field_name, word[instr(word, '=') + 1:] AS field_value,
           count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(event, '[^[:space:]]+')) AS word FROM event_history)
    WHERE regexp_matches(word, '^[A-Za-z][A-Za-z0-9_]*=.') GROUP BY ALL
)
SELECT field_name,
       row_number() OVER (PARTITION BY field_name
                          ORDER BY occurrences DESC, field_value)::INTEGER AS place,
       field_value, occurrences, count(*) OVER (PARTITION BY field_name) AS distinct_values
FROM counts QUALIFY place <= 10
