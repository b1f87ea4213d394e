SELECT id, created_at, user_name, tweet, language FROM facts
WHERE date IS DISTINCT FROM DATE '2023-02-07'
UNION ALL
SELECT * FROM yesterday WHERE CAST(created_at + INTERVAL 7 HOUR AS DATE) = DATE '2023-02-07'
