WITH used AS (SELECT * FROM post_mentions WHERE retweeted_id IS NULL AND instant IS NOT NULL),
reach AS (
    SELECT clock_date, keyword, sum(most) AS followers
    FROM (
        SELECT clock_date, keyword, max(followers_count) AS most
        FROM used WHERE author IS NOT NULL GROUP BY clock_date, keyword, author
    )
    GROUP BY 1, 2
)
SELECT clock_date AS date, keyword, count(*) AS posts,
       coalesce(sum(favorite_count), 0)::BIGINT AS likes,
       coalesce(sum(retweet_count), 0)::BIGINT AS reposts,
       quantile_disc(favorite_count, 0.5) AS median_likes,
       coalesce(any_value(followers), 0)::BIGINT AS followers
FROM used LEFT JOIN reach USING (clock_date, keyword) GROUP BY 1, 2
