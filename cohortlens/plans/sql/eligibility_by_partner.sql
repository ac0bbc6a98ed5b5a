WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), sv AS (SELECT * FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)), l0 AS (SELECT email, tab_ord, tab, substr(tab, strpos(tab, ' - ') + 3) AS module, submitted_at,
  CASE WHEN regexp_full_match(submitted_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]?\d):([0-5]?\d)') THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS ts,
  token, first_name, last_name, answers FROM sv WHERE strpos(tab, ' - ') > 0 AND email IS NOT NULL),
l AS (SELECT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY email, tab_ord ORDER BY ts DESC NULLS LAST) AS rk FROM l0) WHERE rk = 1), pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT * FROM progress WHERE export_file = (SELECT export_file FROM pf)), m AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email, count(*) AS copies FROM rosters WHERE starts_with(file_name, 'Group') AND email IS NOT NULL GROUP BY ALL), gp AS (SELECT m.group_name, ps.user_id, ps.email, ps.first_name, ps.last_name, ps.company, ps.last_sign_in, ps.pct_completed FROM ps JOIN m ON ps.email = m.email), p AS (SELECT group_name, cell, CASE WHEN strpos(cell, 'folders/') > 0 THEN regexp_extract(cell, 'folders/([^/?#]*)', 1) END AS folder_id,
  group_name || ' Progress Report.csv' AS report_name, array_to_string(list_transform(regexp_extract_all(lower(group_name), '\p{L}+|[^\p{L}]+'), lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || x[2:] ELSE x END), '') AS title
 FROM group_config WHERE course = 'Ethics Cohort 2024' AND starts_with(cell, 'https://files.example.org/drive/')), r AS (SELECT p.group_name AS partner_group, p.folder_id, gp.group_name, gp.user_id, gp.email FROM p JOIN gp ON gp.group_name = p.title),
w AS (SELECT email, answers FROM l WHERE module = 'Before You Begin + Welcome Survey'),
y AS (SELECT DISTINCT w.email FROM w WHERE w.email IN (SELECT email FROM gp)
  AND w.answers[1].answer IN ('Completing a Bachelor''s degree', 'Completing an apprenticeship or trades qualification', 'Completing a College/CEGEP certificate or diploma', 'Completing a University certificate or diploma')
  AND w.answers[2].answer IN ('A Canadian citizen studying at a Canadian post-secondary institution', 'A Canadian permanent resident studying at a Canadian post-secondary institution', 'An international student studying at a Canadian post-secondary institution')
  AND w.answers[3].answer IN ('I will not have a current experiential or work integrated learning experience this semester'))
SELECT p.group_name AS partner_group, p.folder_id,
 (SELECT count(DISTINCT r.email) FROM r WHERE r.partner_group = p.group_name AND r.folder_id IS NOT DISTINCT FROM p.folder_id) AS learners,
 (SELECT count(DISTINCT r.email) FROM r WHERE r.partner_group = p.group_name AND r.folder_id IS NOT DISTINCT FROM p.folder_id AND r.email IN (SELECT email FROM y)) AS eligible
FROM p
