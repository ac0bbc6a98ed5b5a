WITH m AS (SELECT regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^.*_', '') AS group_name, email, count(*) AS copies FROM rosters WHERE starts_with(file_name, 'Group') AND email IS NOT NULL GROUP BY ALL) SELECT * FROM m
