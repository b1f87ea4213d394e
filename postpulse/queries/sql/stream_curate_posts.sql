SELECT id, instant AS created_at, user_name, tweet, lang AS language
FROM messages WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1 AND curated
