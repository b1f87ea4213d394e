WITH single AS (
    SELECT DISTINCT user_name, created_at, id, keyword FROM mentions
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND user_name IS NOT NULL
      AND len(list_filter(['saham', 'reksadana', 'sukuk'], lambda k: contains(lower(tweet), k))) = 1
),
moves AS (
    SELECT user_name, keyword AS from_keyword,
           lead(keyword) OVER (PARTITION BY user_name ORDER BY created_at, id, keyword) AS to_keyword
    FROM single
)
SELECT from_keyword, to_keyword, count(*) AS steps, count(DISTINCT user_name) AS people,
       count(*) / sum(count(*)) OVER (PARTITION BY from_keyword) AS share
FROM moves WHERE to_keyword IS NOT NULL GROUP BY 1, 2
