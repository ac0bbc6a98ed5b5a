WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), sv AS (SELECT * FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)), l0 AS (SELECT email, tab_ord, tab, substr(tab, strpos(tab, ' - ') + 3) AS module, submitted_at,
  CASE WHEN regexp_full_match(submitted_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]?\d):([0-5]?\d)') THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS ts,
  token, first_name, last_name, answers FROM sv WHERE strpos(tab, ' - ') > 0 AND email IS NOT NULL),
l AS (SELECT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY email, tab_ord ORDER BY ts DESC NULLS LAST) AS rk FROM l0) WHERE rk = 1), pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT * FROM progress WHERE export_file = (SELECT export_file FROM pf)), m AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email, count(*) AS copies FROM rosters WHERE starts_with(file_name, 'Group') AND email IS NOT NULL GROUP BY ALL), gp AS (SELECT m.group_name, ps.user_id, ps.email, ps.first_name, ps.last_name, ps.company, ps.last_sign_in, ps.pct_completed FROM ps JOIN m ON ps.email = m.email), q AS (SELECT email, min(submitted_at) AS requested_at FROM l WHERE module = 'Request a micro-credential' AND email IN (SELECT email FROM gp) GROUP BY email)
SELECT q.email, q.requested_at, coalesce((SELECT list_sort(list(DISTINCT k.credential_status)) FROM credential_status k WHERE k.email = q.email AND k.credential_status IS NOT NULL), []::VARCHAR[]) AS statuses FROM q
