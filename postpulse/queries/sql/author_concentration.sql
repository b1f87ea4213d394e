WITH persons AS (
    SELECT keyword, count(*) AS n, count(*) OVER (PARTITION BY keyword) AS everyone,
           row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC) AS place
    FROM mentions WHERE user_name IS NOT NULL GROUP BY keyword, user_name
)
SELECT keyword, count(*) AS people, sum(n)::BIGINT AS posts, count(*) FILTER (n = 1) AS one_time_people,
       sum(n) FILTER (place <= (everyone + 99) // 100) / sum(n) AS top_share,
       sum(n * (everyone + 1 - 2 * place)) / (count(*) * sum(n)) AS gini
FROM persons GROUP BY 1
