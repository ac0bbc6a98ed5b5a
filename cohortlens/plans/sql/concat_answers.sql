WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), sv AS (SELECT * FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)), l0 AS (SELECT email, tab_ord, tab, substr(tab, strpos(tab, ' - ') + 3) AS module, submitted_at,
  CASE WHEN regexp_full_match(submitted_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]?\d):([0-5]?\d)') THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS ts,
  token, first_name, last_name, answers FROM sv WHERE strpos(tab, ' - ') > 0 AND email IS NOT NULL),
l AS (SELECT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY email, tab_ord ORDER BY ts DESC NULLS LAST) AS rk FROM l0) WHERE rk = 1), r AS (SELECT *, CASE WHEN strpos(lower(module), 'share a story') > 0 THEN ['what kind of story do you want to share this week?', 'describe the situation', 'how does', 'what opportunities']
  WHEN strpos(lower(module), 'advance understanding') > 0 OR strpos(lower(module), 'deliberate values') > 0 THEN ['what questions are you currently', 'what stood', 'how was']
  WHEN strpos(lower(module), 'career management') > 0 THEN ['situation', 'new opportunity', 'small action'] END AS terms FROM l)
SELECT email, tab_ord, module, token, submitted_at,
 array_to_string([coalesce(a.answer, '') FOR a IN answers IF len([t FOR t IN terms IF strpos(lower(a.question), t) > 0]) > 0], ' ') AS concat_answers
FROM r WHERE terms IS NOT NULL
