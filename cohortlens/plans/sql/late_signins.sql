WITH c AS (SELECT * FROM course_config WHERE (SELECT count(*) FROM course_config) = 1 OR course_name = 'Ethics Cohort 2024' ORDER BY row_ord LIMIT 1), s AS (SELECT tab_ord, tab, CASE WHEN starts_with(tab, 'TSPS - ') THEN substr(tab, 8) ELSE tab END AS label, first_name, last_name, email, submitted_at FROM attendance WHERE workbook = (SELECT attendance_url FROM c)),
t AS (SELECT label,
  CAST(CASE WHEN regexp_full_match(submitted_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]?\d):([0-5]?\d)') THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS DATE) AS signed_day,
  regexp_extract(label, '([A-Za-z]+) (\d{1,2})$', 1) AS mon, regexp_extract(label, '([A-Za-z]+) (\d{1,2})$', 2) AS dd FROM s),
u AS (SELECT label, signed_day,
  CAST(try_strptime(CAST(year(signed_day) AS VARCHAR) || '-' ||
    CAST(CASE mon WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4 WHEN 'May' THEN 5 WHEN 'Jun' THEN 6
      WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8 WHEN 'Sep' THEN 9 WHEN 'Sept' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END AS VARCHAR)
    || '-' || dd, '%Y-%m-%d') AS DATE) AS session_day FROM t WHERE dd <> ''),
v AS (SELECT label, signed_day, CAST(CASE WHEN date_diff('day', signed_day, session_day) > 335 THEN session_day - INTERVAL 1 YEAR
  WHEN date_diff('day', signed_day, session_day) < -335 THEN session_day + INTERVAL 1 YEAR ELSE session_day END AS DATE) AS session_day FROM u)
SELECT label, count(*) AS sign_ins, count(*) FILTER (WHERE signed_day > session_day) AS late,
 coalesce(max(date_diff('day', session_day, signed_day)) FILTER (WHERE signed_day > session_day), 0) AS max_days_late
FROM v WHERE signed_day IS NOT NULL AND session_day IS NOT NULL GROUP BY label
