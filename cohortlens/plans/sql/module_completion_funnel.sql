WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), sv AS (SELECT * FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)), pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT * FROM progress WHERE export_file = (SELECT export_file FROM pf)), m AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email, count(*) AS copies FROM rosters WHERE starts_with(file_name, 'Group') AND email IS NOT NULL GROUP BY ALL), gp AS (SELECT m.group_name, ps.user_id, ps.email, ps.first_name, ps.last_name, ps.company, ps.last_sign_in, ps.pct_completed FROM ps JOIN m ON ps.email = m.email),
e AS (SELECT DISTINCT email FROM gp),
t AS (SELECT DISTINCT tab_ord, substr(tab, strpos(tab, ' - ') + 3) AS module FROM sv WHERE strpos(tab, ' - ') > 0),
a AS (SELECT DISTINCT email, tab_ord FROM sv WHERE strpos(tab, ' - ') > 0 AND email IN (SELECT email FROM e)),
n AS (SELECT count(*) AS learners FROM e)
SELECT t.tab_ord, t.module, CAST(row_number() OVER (ORDER BY t.tab_ord, t.module) AS INTEGER) AS position,
 (SELECT count(*) FROM a WHERE a.tab_ord = t.tab_ord) AS responded,
 (SELECT count(*) FROM e WHERE NOT EXISTS (SELECT 1 FROM t t2 WHERE t2.tab_ord <= t.tab_ord
    AND NOT EXISTS (SELECT 1 FROM a WHERE a.email = e.email AND a.tab_ord = t2.tab_ord))) AS reached,
 (SELECT learners FROM n) AS learners
FROM t
