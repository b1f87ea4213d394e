SELECT 'total_tweet' AS mart, NULL::VARCHAR AS keyword, NULL::DATE AS date, NULL::BIGINT AS hour,
       NULL::VARCHAR AS user_name, count(*) AS total, NULL::BIGINT AS rank
FROM facts
UNION ALL
SELECT 'total_tweet_per_keyword', k.keyword, NULL, NULL, NULL, count(m.keyword), NULL
FROM keywords k LEFT JOIN mentions m USING (keyword) GROUP BY 2
UNION ALL
SELECT 'total_tweet_daily_per_keyword', keyword, date, NULL, NULL, count(*), NULL
FROM dated_mentions GROUP BY 2, 3
UNION ALL
SELECT 'total_tweet_hourly_per_keyword', keyword, NULL, hour(local_time), NULL, count(*), NULL
FROM dated_mentions GROUP BY 2, 4
UNION ALL
(
    SELECT 'most_active_user', NULL, NULL, NULL, user_name, count(*), rank() OVER (ORDER BY count(*) DESC)
    FROM facts GROUP BY 5 HAVING count(*) >= 2
    ORDER BY 6 DESC, 5 NULLS LAST LIMIT 10
)
