SELECT arrival,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN NOT readable THEN 'unreadable'
            WHEN id_str IS NULL THEN 'no_id'
            WHEN clock IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status,
       id, id_str, time_text AS created_at, user_name, full_text, lang
FROM messages JOIN topic_messages USING (arrival)
