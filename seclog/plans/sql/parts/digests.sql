-- One digest per `scope` of `lines`.
pattern_counts AS (
    SELECT scope, count(line) AS n,
           regexp_replace(regexp_replace(regexp_replace(line,
               '\[\d{4}-\d{2}-\d{2} [0-9:.]+\]', '<ts>', 'g'),
               '\d{1,3}(\.\d{1,3}){3}', '<ip>', 'g'),
               'user=[^[:space:]]+', 'user=<user>', 'g') AS pattern
    FROM lines GROUP BY ALL
),
digests AS (
    SELECT scope, sum(n)::BIGINT AS events, count(pattern) AS patterns,
           events || ' events, ' || patterns || ' patterns. Top: ' || array_to_string(
               (list(pattern || ' (' || n || ')' ORDER BY n DESC, pattern) FILTER (n > 0))[:5], '; '
           ) AS summary
    FROM pattern_counts GROUP BY scope
)
