SELECT DISTINCT group_name FROM group_config WHERE course = 'Ethics Cohort 2024' AND cell = 'x'
