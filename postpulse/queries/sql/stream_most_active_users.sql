SELECT date, user_name, count(*) AS total_tweet,
       rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS rank
FROM facts WHERE date IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, user_name NULLS LAST) <= 10
