WITH {{staged}}, {{curated}},
unlabelled AS (SELECT {{event_columns}} FROM curated),
{{overview}}
