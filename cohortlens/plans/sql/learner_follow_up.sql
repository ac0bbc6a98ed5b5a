WITH newest AS (
  SELECT export_file FROM progress
  WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv')
  GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
members AS (
  SELECT DISTINCT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email
  FROM rosters WHERE starts_with(file_name, 'Group')),
course AS (SELECT * FROM course_config WHERE course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1),
times AS (
  SELECT 'session' AS kind, email, submitted_at FROM attendance
  WHERE workbook = (SELECT attendance_url FROM course)
  UNION ALL
  SELECT 'survey', email, submitted_at FROM survey_answers
  WHERE workbook = (SELECT answers_url FROM course) AND contains(tab, ' - ')),
latest AS (
  SELECT email, max(ts) FILTER (WHERE kind = 'session') AS last_session,
    max(ts) FILTER (WHERE kind = 'survey') AS last_survey
  FROM (SELECT kind, email,
          CASE WHEN regexp_full_match(submitted_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]?\d:[0-5]?\d')
            THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS ts FROM times)
  GROUP BY email),
active AS (
  SELECT group_name, user_id, p.email, file_modified_at,
    try_strptime(last_sign_in, '%Y-%m-%d %H:%M:%S') AS last_platform, last_session, last_survey
  FROM progress p JOIN members m ON m.email = p.email LEFT JOIN latest l ON l.email = p.email
  WHERE export_file = (SELECT export_file FROM newest))
SELECT * EXCLUDE (file_modified_at), greatest(last_platform, last_session, last_survey) AS last_active,
  CASE WHEN last_active IS NOT NULL
    THEN greatest(0, date_diff('day', last_active::DATE, file_modified_at::DATE)) END AS days_silent
FROM active
