SELECT n.course_name, k.course_id IS NOT NULL AS in_catalog, k.course_id
FROM (SELECT DISTINCT course_name FROM course_config) n
LEFT JOIN (SELECT name, min(course_id) AS course_id FROM course_catalog GROUP BY name) k ON k.name = n.course_name
