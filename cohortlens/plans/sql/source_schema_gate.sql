WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), f AS (SELECT regexp_replace(path, '^.*/', '') AS name, header FROM download_listing
  WHERE snapshot = (SELECT max(snapshot) FROM download_listing) AND NOT ends_with(path, '.crdownload'))
SELECT 'roster' AS kind, name, coalesce(bool_or(list_contains(header, 'Email')), false) AS accepted,
 CASE WHEN NOT coalesce(bool_or(list_contains(header, 'Email')), false) THEN 'no Email column' END AS reason
FROM f WHERE starts_with(name, 'Group') GROUP BY name
UNION ALL
SELECT DISTINCT 'survey_tab', tab, coalesce(strpos(tab, ' - '), 0) > 0, CASE WHEN coalesce(strpos(tab, ' - '), 0) = 0 THEN 'no module in title' END
FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)
