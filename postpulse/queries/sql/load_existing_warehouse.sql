SELECT id, created_at, user_name, tweet, language FROM facts
UNION ALL
SELECT id, instant, user_name, tweet, lang FROM records WHERE curated
