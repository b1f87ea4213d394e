WITH counted AS (
    SELECT retweeted_id AS id, count(*) AS reposts, count(DISTINCT author) AS reposters
    FROM posts WHERE retweeted_id IS NOT NULL GROUP BY 1
)
SELECT c.id, row_number() OVER (ORDER BY reposts DESC, c.id)::INT AS position, reposts, reposters,
       p.id IS NOT NULL AS collected, user_name, full_text
FROM counted c LEFT JOIN posts p ON p.id = c.id QUALIFY position <= 100
