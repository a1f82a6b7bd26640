WITH {{staged}}, {{curated}}
SELECT filename, row_number, {{event_columns}} FROM curated
