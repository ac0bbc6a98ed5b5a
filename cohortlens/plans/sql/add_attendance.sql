WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), s AS (SELECT tab_ord, tab, CASE WHEN starts_with(tab, 'TSPS - ') THEN substr(tab, 8) ELSE tab END AS label, first_name, last_name, email, submitted_at FROM attendance WHERE workbook = (SELECT attendance_url FROM c)), pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT * FROM progress WHERE export_file = (SELECT export_file FROM pf)), m AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email, count(*) AS copies FROM rosters WHERE starts_with(file_name, 'Group') AND email IS NOT NULL GROUP BY ALL), gp AS (SELECT m.group_name, ps.user_id, ps.email, ps.first_name, ps.last_name, ps.company, ps.last_sign_in, ps.pct_completed FROM ps JOIN m ON ps.email = m.email), a AS (SELECT email, count(DISTINCT label) AS n FROM s WHERE email IS NOT NULL GROUP BY email)
SELECT gp.group_name, gp.user_id, gp.email, coalesce(a.n, 0) AS attendance_count FROM gp LEFT JOIN a ON a.email = gp.email
