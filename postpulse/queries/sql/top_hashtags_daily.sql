WITH counted AS (
    SELECT clock_date AS date, hashtag, count(DISTINCT id) AS posts, count(DISTINCT author) AS people
    FROM (SELECT *, lower(unnest(hashtags)) AS hashtag FROM posts)
    WHERE instant IS NOT NULL AND hashtag <> '' GROUP BY 1, 2
)
SELECT date, hashtag, row_number() OVER (PARTITION BY date ORDER BY posts DESC, hashtag)::INT AS position,
       posts, people
FROM counted QUALIFY position <= 10
