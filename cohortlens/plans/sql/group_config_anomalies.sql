SELECT group_name, cell FROM group_config WHERE course = 'Ethics Cohort 2024' AND cell IS NOT NULL AND cell <> '' AND cell <> 'x'
 AND NOT starts_with(cell, 'https://files.example.org/drive/')
UNION ALL
SELECT group_name, cell FROM group_config WHERE course = 'Ethics Cohort 2024' AND starts_with(cell, 'https://files.example.org/drive/') AND strpos(cell, 'folders/') = 0
