WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), sv AS (SELECT * FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)) SELECT tab_ord, submitted_at, count(*) AS rows FROM sv
WHERE NOT coalesce(regexp_full_match(submitted_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]?\d):([0-5]?\d)') AND try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') IS NOT NULL, false)
GROUP BY ALL
