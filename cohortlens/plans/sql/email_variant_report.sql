WITH e AS (SELECT email, 'progress' AS source FROM progress UNION SELECT email, 'rosters' FROM rosters
 UNION SELECT email, 'attendance' FROM attendance UNION SELECT email, 'survey_answers' FROM survey_answers
 UNION SELECT email, 'credential_status' FROM credential_status),
f AS (SELECT DISTINCT email, source, lower(regexp_replace(email, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS form FROM e WHERE email IS NOT NULL)
SELECT form, list_sort(list(DISTINCT email)) AS variants, list_sort(list(DISTINCT source)) AS sources FROM f GROUP BY form HAVING count(DISTINCT email) >= 2
