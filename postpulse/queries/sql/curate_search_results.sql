SELECT id, instant AS created_at, user_name, tweet, lang AS language FROM fetches WHERE curated
