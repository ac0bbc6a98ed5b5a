WITH newest AS (
  SELECT export_file FROM progress
  WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv')
  GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
members AS (
  SELECT DISTINCT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email
  FROM rosters WHERE starts_with(file_name, 'Group')),
partners AS (
  SELECT DISTINCT group_name || ' Progress Report.csv' AS report_name,
    array_to_string(list_transform(regexp_extract_all(lower(group_name), '\p{L}+|[^\p{L}]+'),
      lambda x: upper(x[1]) || x[2:]), '') AS title
  FROM group_config
  WHERE course = 'Ethics Cohort 2024' AND starts_with(cell, 'https://files.example.org/drive/')),
today AS (
  SELECT report_name, email FROM partners
  JOIN members ON title = group_name
  JOIN progress USING (email)
  WHERE export_file = (SELECT export_file FROM newest)),
before AS (
  SELECT report_name, email FROM published_reports WHERE course = 'Ethics Cohort 2024'
    AND published_at = (SELECT max(published_at) FROM published_reports WHERE course = 'Ethics Cohort 2024'))
SELECT *, 'added' AS change FROM (SELECT * FROM today EXCEPT SELECT * FROM before)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM today)
