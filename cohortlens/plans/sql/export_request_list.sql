SELECT l.listing_ord, split_part(l.text, chr(10), 1) AS group_name, l.link || '.csv' AS link
FROM group_listing l WHERE split_part(l.text, chr(10), 1) IN (SELECT group_name FROM group_config WHERE course = 'Ethics Cohort 2024' AND cell = 'x')
