WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1) SELECT c.*, (SELECT min(course_id) FROM course_catalog WHERE name = c.course_name) AS catalog_course_id,
 (SELECT count(*) FROM group_config WHERE course = 'Ethics Cohort 2024' AND starts_with(cell, 'https://files.example.org/drive/')) AS partner_count,
 (SELECT count(DISTINCT group_name) FROM group_config WHERE course = 'Ethics Cohort 2024' AND cell = 'x') AS participant_count
FROM c
