WITH unlabelled AS (FROM analyst_labels WHERE label IS NOT NULL), {{classified}}
SELECT label, top_label AS predicted, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_label,
       count(*) / sum(count(*)) OVER (PARTITION BY top_label) AS share_of_predicted
FROM classified GROUP BY label, top_label
