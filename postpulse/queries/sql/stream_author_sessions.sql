WITH paced AS (
    SELECT *, created_at - INTERVAL 30 MINUTE
              > lag(created_at) OVER (PARTITION BY user_name ORDER BY created_at) AS starts
    FROM facts WHERE user_name IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_name ORDER BY created_at) AS session
    FROM paced
)
SELECT user_name, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS posts,
       count(*) FILTER (regexp_matches(lower(tweet), 'saham|reksadana|sukuk')) AS keyword_posts
FROM numbered GROUP BY user_name, session
