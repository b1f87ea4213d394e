SELECT local_date, id_str, id, instant AS created_at, user_name, tweet, lang AS language
FROM records WHERE curated
