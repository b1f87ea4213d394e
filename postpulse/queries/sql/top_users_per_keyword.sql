SELECT *, rank() OVER (PARTITION BY week, keyword ORDER BY total_tweet DESC) AS rank
FROM (
    SELECT date_trunc('week', date)::DATE AS week, keyword, user_name, count(*) AS total_tweet
    FROM dated_mentions GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
QUALIFY row_number() OVER (PARTITION BY week, keyword ORDER BY total_tweet DESC, user_name NULLS LAST) <= 10
