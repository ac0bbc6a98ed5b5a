WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), s AS (SELECT tab_ord, tab, CASE WHEN starts_with(tab, 'TSPS - ') THEN substr(tab, 8) ELSE tab END AS label, first_name, last_name, email, submitted_at FROM attendance WHERE workbook = (SELECT attendance_url FROM c)), pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT * FROM progress WHERE export_file = (SELECT export_file FROM pf)), m AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email, count(*) AS copies FROM rosters WHERE starts_with(file_name, 'Group') AND email IS NOT NULL GROUP BY ALL), gp AS (SELECT m.group_name, ps.user_id, ps.email, ps.first_name, ps.last_name, ps.company, ps.last_sign_in, ps.pct_completed FROM ps JOIN m ON ps.email = m.email),
att AS (SELECT email, 'Attendance - ' || label AS column_name, bool_or(coalesce(CASE WHEN regexp_full_match(submitted_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]?\d):([0-5]?\d)') THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END < TIMESTAMP '2024-09-01', true)) AS known FROM s WHERE email IN (SELECT email FROM gp) GROUP BY ALL),
l0 AS (SELECT email, tab_ord, substr(tab, strpos(tab, ' - ') + 3) AS module, CASE WHEN regexp_full_match(submitted_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]?\d):([0-5]?\d)') THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS ts, answers FROM survey_answers
  WHERE workbook = (SELECT answers_url FROM c) AND strpos(tab, ' - ') > 0 AND email IN (SELECT email FROM gp)),
sides AS (SELECT 'new' AS side, * FROM l0 UNION ALL SELECT 'old', * FROM l0 WHERE coalesce(ts < TIMESTAMP '2024-09-01', true)),
l AS (SELECT * FROM sides QUALIFY rank() OVER (PARTITION BY side, email, tab_ord ORDER BY ts DESC NULLS LAST) = 1),
a AS (SELECT side, email, module, unnest(answers) AS a FROM l),
v AS (SELECT email, module || '_' || a.question AS column_name,
  coalesce(list_sort(list(DISTINCT a.answer) FILTER (side = 'old')), []) AS old_values, coalesce(list_sort(list(DISTINCT a.answer) FILTER (side = 'new')), []) AS new_values
  FROM a WHERE a.question IS NOT NULL AND a.answer IS NOT NULL GROUP BY ALL)
SELECT email, column_name, []::VARCHAR[] AS old_values, ['ATTENDED'] AS new_values FROM att WHERE NOT known
UNION ALL SELECT * FROM v WHERE old_values <> new_values
