SELECT date, keyword, count(*) AS posts, count(DISTINCT root_id) AS discussions,
       count(DISTINCT root_id) FILTER (date = first_date) AS new_discussions
FROM (
    SELECT clock_date AS date, keyword, root_id,
           min(clock_date) OVER (PARTITION BY keyword, root_id) AS first_date
    FROM post_mentions JOIN threads USING (id)
    WHERE retweeted_id IS NULL AND instant IS NOT NULL AND clock_date <> DATE '2022-12-28'
)
GROUP BY 1, 2
