WITH pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT * FROM progress WHERE export_file = (SELECT export_file FROM pf)), m AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email, count(*) AS copies FROM rosters WHERE starts_with(file_name, 'Group') AND email IS NOT NULL GROUP BY ALL), gp AS (SELECT m.group_name, ps.user_id, ps.email, ps.first_name, ps.last_name, ps.company, ps.last_sign_in, ps.pct_completed FROM ps JOIN m ON ps.email = m.email), p AS (SELECT group_name, cell, CASE WHEN strpos(cell, 'folders/') > 0 THEN regexp_extract(cell, 'folders/([^/?#]*)', 1) END AS folder_id,
  group_name || ' Progress Report.csv' AS report_name, array_to_string(list_transform(regexp_extract_all(lower(group_name), '\p{L}+|[^\p{L}]+'), lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || x[2:] ELSE x END), '') AS title
 FROM group_config WHERE course = 'Ethics Cohort 2024' AND starts_with(cell, 'https://files.example.org/drive/')), r AS (SELECT p.group_name AS partner_group, p.folder_id, gp.group_name, gp.user_id, gp.email FROM p JOIN gp ON gp.group_name = p.title) SELECT * FROM r
