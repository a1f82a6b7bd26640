WITH unlabelled AS (FROM analyst_labels WHERE label IS NOT NULL), {{classified}},
neighbours AS (
    SELECT review_id, label, top_label,
           regexp_extract(unnest(pieces), '\p{L}+$') AS one,
           regexp_extract(unnest(pieces[2:]), '^\p{L}+') AS other
    FROM (SELECT *, string_split(lower(event), ' ') AS pieces FROM classified)
    WHERE top_label IS NOT NULL
),
counts AS (
    SELECT label, one || ' ' || other AS phrase, count(DISTINCT review_id) AS reviews,
           count(DISTINCT review_id) FILTER (top_label <> label) AS missed,
           reviews / sum(reviews) OVER (PARTITION BY phrase) AS "precision"
    FROM neighbours WHERE one <> '' AND other <> '' GROUP BY label, phrase
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY missed DESC, phrase)::INTEGER AS place,
       phrase, reviews, missed, "precision"
FROM counts WHERE "precision" >= 0.8 AND missed >= 3 QUALIFY place <= 10
