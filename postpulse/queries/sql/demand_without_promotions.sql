WITH promotions AS (SELECT lower(tweet) AS text FROM facts GROUP BY 1 HAVING count(DISTINCT user_name) >= 3)
SELECT date, keyword, count(*) AS total, count(text) AS promoted, count(*) - count(text) AS organic
FROM dated_mentions LEFT JOIN promotions ON lower(tweet) = text GROUP BY 1, 2
