WITH f AS (SELECT message_id, received_at, sender, subject FROM messages WHERE NOT seen AND strpos(lower(subject), 'export') > 0 AND strpos(lower(sender), 'coursehub') > 0) SELECT * FROM f
