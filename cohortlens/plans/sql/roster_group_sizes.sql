WITH pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT * FROM progress WHERE export_file = (SELECT export_file FROM pf)), r AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email FROM rosters WHERE starts_with(file_name, 'Group'))
SELECT group_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS null_emails, count(DISTINCT email) AS members,
 count(DISTINCT email) FILTER (WHERE email IN (SELECT email FROM ps)) AS with_progress
FROM r GROUP BY group_name
