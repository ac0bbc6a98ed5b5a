WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), sv AS (SELECT * FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)), t AS (SELECT tab_ord, tab, min([a.question FOR a IN answers]) AS qs FROM sv WHERE strpos(tab, ' - ') > 0 GROUP BY tab_ord, tab),
h AS (SELECT tab_ord, substr(tab, strpos(tab, ' - ') + 3) AS module, ['Submitted At', 'Token', 'first_name', 'last_name'] || qs AS hs FROM t)
SELECT tab_ord, module, CAST(i AS INTEGER) AS position, hs[i] AS header, module || '_' || hs[i] AS column_name FROM h, range(1, len(hs) + 1) r(i)
