WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), sv AS (SELECT * FROM survey_answers WHERE workbook = (SELECT answers_url FROM c)), n AS (
 SELECT unnest(['First Name', 'Last Name', 'Email', 'Company', 'Last Sign In', '% Completed', 'Group', 'Attendance Count', 'Extended Survey Eligibility']) AS column_name
 UNION
 SELECT substr(tab, strpos(tab, ' - ') + 3) || '_' || unnest(['Submitted At', 'Token', 'first_name', 'last_name'] || [a.question FOR a IN answers]) FROM sv WHERE strpos(tab, ' - ') > 0
 UNION
 SELECT substr(tab, strpos(tab, ' - ') + 3) || '_concat_answers' FROM sv WHERE strpos(tab, ' - ') > 0 AND (
   strpos(lower(tab), 'share a story') > 0 OR strpos(lower(tab), 'advance understanding') > 0 OR strpos(lower(tab), 'deliberate values') > 0 OR strpos(lower(tab), 'career management') > 0))
SELECT column_name, NOT (strpos(column_name, 'Token') > 0 OR strpos(column_name, 'last_name') > 0 OR strpos(column_name, 'first_name') > 0) AS kept FROM n
