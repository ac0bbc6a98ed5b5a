WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), sv AS (SELECT * FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)), pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT * FROM progress WHERE export_file = (SELECT export_file FROM pf)), m AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email, count(*) AS copies FROM rosters WHERE starts_with(file_name, 'Group') AND email IS NOT NULL GROUP BY ALL), gp AS (SELECT m.group_name, ps.user_id, ps.email FROM ps JOIN m ON ps.email = m.email),
mem AS (SELECT DISTINCT group_name, email FROM gp),
r AS (SELECT DISTINCT email FROM sv WHERE strpos(tab, ' - ') > 0 AND substr(tab, strpos(tab, ' - ') + 3) = 'Request a micro-credential' AND email IS NOT NULL),
k AS (SELECT DISTINCT email FROM credential_status)
SELECT group_name, count(*) AS learners,
 count(*) FILTER (WHERE email IN (SELECT email FROM r)) AS requested,
 count(*) FILTER (WHERE email IN (SELECT email FROM r) AND email IN (SELECT email FROM k)) AS requested_with_record,
 count(*) FILTER (WHERE email NOT IN (SELECT email FROM r) AND email IN (SELECT email FROM k)) AS record_without_request
FROM mem GROUP BY group_name
