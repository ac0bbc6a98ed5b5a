WITH ranked AS (
  SELECT export_file, row_number() OVER (ORDER BY max(file_modified_at) DESC, export_file DESC) AS rank
  FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv')
  GROUP BY export_file),
members AS (
  SELECT DISTINCT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email
  FROM rosters WHERE starts_with(file_name, 'Group')),
previous AS (SELECT user_id, pct_completed FROM progress JOIN ranked USING (export_file) WHERE rank = 2)
SELECT group_name, p.user_id, p.email, p.pct_completed, b.pct_completed AS previous_pct,
  p.pct_completed - b.pct_completed AS gained, b.user_id IS NULL AS joined
FROM progress p JOIN ranked USING (export_file) JOIN members m ON m.email = p.email
LEFT JOIN previous b ON b.user_id = p.user_id
WHERE rank = 1
