SELECT date, keyword, count(*) AS total, max(created_at) AS last_created_at
FROM dated_mentions GROUP BY 1, 2
