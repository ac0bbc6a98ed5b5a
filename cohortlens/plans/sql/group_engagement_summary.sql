WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), s AS (SELECT tab_ord, tab, CASE WHEN starts_with(tab, 'TSPS - ') THEN substr(tab, 8) ELSE tab END AS label, first_name, last_name, email, submitted_at FROM attendance WHERE workbook = (SELECT attendance_url FROM c)), sv AS (SELECT * FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)), l0 AS (SELECT email, tab_ord, tab, substr(tab, strpos(tab, ' - ') + 3) AS module, submitted_at,
  CASE WHEN regexp_full_match(submitted_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]?\d):([0-5]?\d)') THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS ts,
  token, first_name, last_name, answers FROM sv WHERE strpos(tab, ' - ') > 0 AND email IS NOT NULL),
l AS (SELECT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY email, tab_ord ORDER BY ts DESC NULLS LAST) AS rk FROM l0) WHERE rk = 1), pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT * FROM progress WHERE export_file = (SELECT export_file FROM pf)), m AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email, count(*) AS copies FROM rosters WHERE starts_with(file_name, 'Group') AND email IS NOT NULL GROUP BY ALL), gp AS (SELECT m.group_name, ps.user_id, ps.email, ps.first_name, ps.last_name, ps.company, ps.last_sign_in, ps.pct_completed FROM ps JOIN m ON ps.email = m.email),
mem AS (SELECT DISTINCT group_name, email FROM gp),
a AS (SELECT email, count(DISTINCT label) AS n FROM s WHERE email IS NOT NULL GROUP BY email),
y AS (SELECT DISTINCT email FROM l WHERE module = 'Before You Begin + Welcome Survey'
  AND answers[1].answer IN ('Completing a Bachelor''s degree', 'Completing an apprenticeship or trades qualification', 'Completing a College/CEGEP certificate or diploma', 'Completing a University certificate or diploma')
  AND answers[2].answer IN ('A Canadian citizen studying at a Canadian post-secondary institution', 'A Canadian permanent resident studying at a Canadian post-secondary institution', 'An international student studying at a Canadian post-secondary institution')
  AND answers[3].answer IN ('I will not have a current experiential or work integrated learning experience this semester'))
SELECT mem.group_name, count(*) AS learners, count(*) FILTER (WHERE a.n > 0) AS attended, avg(coalesce(a.n, 0)) AS mean_sessions,
 count(*) FILTER (WHERE mem.email IN (SELECT email FROM l)) AS responded,
 count(*) FILTER (WHERE mem.email IN (SELECT email FROM y)) AS eligible,
 count(*) FILTER (WHERE mem.email IN (SELECT email FROM credential_status)) AS with_credential
FROM mem LEFT JOIN a ON a.email = mem.email GROUP BY mem.group_name
