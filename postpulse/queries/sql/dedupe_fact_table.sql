(
    SELECT id, created_at, user_name, tweet, language, count(*) OVER (PARTITION BY id) AS copies
    FROM facts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY created_at DESC NULLS LAST, tweet DESC NULLS LAST,
                 user_name DESC NULLS LAST, language DESC NULLS LAST) = 1
)
UNION ALL
SELECT id, created_at, user_name, tweet, language, count(*) FROM facts WHERE id IS NULL GROUP BY ALL
