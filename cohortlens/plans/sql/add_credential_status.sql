WITH pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT * FROM progress WHERE export_file = (SELECT export_file FROM pf)), m AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email, count(*) AS copies FROM rosters WHERE starts_with(file_name, 'Group') AND email IS NOT NULL GROUP BY ALL), gp AS (SELECT m.group_name, ps.user_id, ps.email, ps.first_name, ps.last_name, ps.company, ps.last_sign_in, ps.pct_completed FROM ps JOIN m ON ps.email = m.email) SELECT gp.group_name, gp.user_id, gp.email, k.credential_status, k.notes FROM gp LEFT JOIN credential_status k ON k.email = gp.email
