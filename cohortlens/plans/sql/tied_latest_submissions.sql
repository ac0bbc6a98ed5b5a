WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), sv AS (SELECT * FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)), l0 AS (SELECT email, tab_ord, tab, substr(tab, strpos(tab, ' - ') + 3) AS module, submitted_at,
  CASE WHEN regexp_full_match(submitted_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]?\d):([0-5]?\d)') THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS ts,
  token, first_name, last_name, answers FROM sv WHERE strpos(tab, ' - ') > 0 AND email IS NOT NULL),
l AS (SELECT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY email, tab_ord ORDER BY ts DESC NULLS LAST) AS rk FROM l0) WHERE rk = 1), d AS (SELECT DISTINCT * FROM l)
SELECT email, tab_ord, any_value(module) AS module, (SELECT count(*) FROM l x WHERE x.email = d.email AND x.tab_ord = d.tab_ord) AS tied_rows, count(*) AS distinct_rows, bool_or(ts IS NOT NULL) AS parsed
FROM d GROUP BY email, tab_ord HAVING (SELECT count(*) FROM l x WHERE x.email = d.email AND x.tab_ord = d.tab_ord) >= 2
