WITH f AS (SELECT message_id, received_at, sender, subject FROM messages WHERE NOT seen AND strpos(lower(subject), 'export') > 0 AND strpos(lower(sender), 'coursehub') > 0), v AS (SELECT message_id, replace(replace(subject, chr(13), ''), chr(10), '') AS s FROM f)
SELECT message_id, nullif(regexp_extract(s, 'Survey Results For (.* .*\d{4}) - ', 1), '') AS found_course,
 coalesce(nullif(regexp_extract(s, 'Survey Results For (.* .*\d{4}) - ', 1), '') = 'Ethics Cohort 2024', false) AS matches
FROM v WHERE strpos(s, 'Survey Results') > 0
