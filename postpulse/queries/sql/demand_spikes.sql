WITH totals AS (SELECT date, keyword, count(*) AS total FROM dated_mentions GROUP BY 1, 2),
compared AS (
    SELECT *, (SELECT coalesce(sum(total), 0) FROM totals b
               WHERE b.keyword = t.keyword AND b.date BETWEEN t.date - 7 AND t.date - 1) / 7 AS baseline
    FROM totals t
),
leaders AS (
    SELECT date, keyword, user_name, count(*) AS n FROM dated_mentions WHERE user_name IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY date, keyword ORDER BY count(*) DESC, user_name) = 1
)
SELECT date, keyword, total, baseline, user_name AS top_user, coalesce(n, 0) AS top_user_posts
FROM compared LEFT JOIN leaders USING (date, keyword)
WHERE date >= DATE '2023-01-05' AND total >= 3 AND total > 2 * baseline
