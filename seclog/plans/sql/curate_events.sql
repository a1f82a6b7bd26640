WITH {{landed}}, {{curated}}
SELECT {{event_columns}} FROM curated
