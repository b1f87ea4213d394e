SELECT clock_date AS local_date, id_str, arrival, user_name, full_text, lang, favorite_count
FROM published WHERE id_str IS NOT NULL AND clock IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY clock_date, id_str ORDER BY arrival DESC) = 1
