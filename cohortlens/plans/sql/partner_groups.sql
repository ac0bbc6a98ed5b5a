SELECT group_name, cell, CASE WHEN strpos(cell, 'folders/') > 0 THEN regexp_extract(cell, 'folders/([^/?#]*)', 1) END AS folder_id,
 group_name || ' Progress Report.csv' AS report_name
FROM group_config WHERE course = 'Ethics Cohort 2024' AND starts_with(cell, 'https://files.example.org/drive/')
