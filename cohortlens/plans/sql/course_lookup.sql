WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1) SELECT * FROM c
