SELECT keyword, id, created_at, user_name, tweet FROM mentions
