SELECT CAST(created_at + INTERVAL 7 HOUR AS DATE) AS date, keyword, count(*) AS total
FROM (SELECT created_at, tweet FROM facts UNION ALL SELECT created_at, tweet FROM yesterday)
JOIN keywords ON contains(lower(tweet), keyword)
WHERE date <> DATE '2022-12-28' GROUP BY 1, 2
