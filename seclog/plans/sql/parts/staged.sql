-- One row per document of the staged files.
files AS (
    WITH texts AS (
        SELECT filename, content,
               CASE WHEN regexp_matches(content, '^[[:space:]]*\[') THEN content END AS raw
        FROM stage_files
    ),
    {{parsed}}
    SELECT filename,
           CASE WHEN document IS NOT NULL
                THEN [coalesce(e::VARCHAR, 'null') FOR e IN json_extract(document, '$[*]')]
                WHEN raw IS NOT NULL THEN [raw]
                ELSE list_filter(regexp_split_to_array(content, '\r?\n'),
                                 lambda line: regexp_matches(line, '[^[:space:]]'))
           END AS documents
    FROM parsed
),
texts AS (
    SELECT filename, generate_subscripts(documents, 1) AS row_number, unnest(documents) AS raw
    FROM files
),
{{parsed}}
