WITH pf AS (SELECT export_file FROM progress WHERE lower(export_file) = lower('Progress Report_Ethics Cohort 2024.csv') GROUP BY export_file ORDER BY max(file_modified_at) DESC, export_file DESC LIMIT 1),
ps AS (SELECT DISTINCT user_id, email FROM progress WHERE export_file = (SELECT export_file FROM pf)),
r AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, user_id, email FROM rosters WHERE starts_with(file_name, 'Group')),
gp AS (SELECT DISTINCT r.group_name, ps.user_id FROM ps JOIN r ON ps.email = r.email),
listed AS (SELECT group_name, user_id, coalesce(list_sort(list(DISTINCT email) FILTER (WHERE email IS NOT NULL)), []) AS roster_emails FROM r GROUP BY ALL)
SELECT ps.user_id, ps.email, l.group_name, l.roster_emails FROM ps JOIN listed l USING (user_id) WHERE (l.group_name, ps.user_id) NOT IN (SELECT (group_name, user_id) FROM gp)
UNION ALL
SELECT user_id, email, NULL, [] FROM ps WHERE user_id NOT IN (SELECT user_id FROM r WHERE user_id IS NOT NULL) AND user_id NOT IN (SELECT user_id FROM gp)
