WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), s AS (SELECT tab_ord, tab, CASE WHEN starts_with(tab, 'TSPS - ') THEN substr(tab, 8) ELSE tab END AS label, first_name, last_name, email, submitted_at FROM attendance WHERE workbook = (SELECT attendance_url FROM c)) SELECT email, count(DISTINCT label) AS attendance_count FROM s WHERE email IS NOT NULL GROUP BY email
