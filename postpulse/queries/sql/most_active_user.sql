SELECT user_name, count(*) AS total_tweet, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM facts GROUP BY 1 HAVING count(*) >= 2
ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
