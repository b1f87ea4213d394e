WITH candidates AS (
    SELECT true AS is_fact, id, created_at, user_name, tweet, language FROM facts
    UNION ALL
    SELECT false, id, created_at, user_name, tweet, language FROM indexed
),
winners AS (
    SELECT *, count(*) FILTER (NOT is_fact) OVER (PARTITION BY id) AS documents
    FROM candidates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY is_fact DESC, created_at DESC NULLS LAST, tweet DESC NULLS LAST,
                 user_name DESC NULLS LAST, language DESC NULLS LAST) = 1
),
identical AS (
    SELECT id, created_at, user_name, tweet, language FROM winners
    INTERSECT
    SELECT id, created_at, user_name, tweet, language FROM indexed
)
SELECT id, created_at, user_name, tweet, language,
       CASE WHEN documents = 0 THEN 'inserted'
            WHEN NOT is_fact THEN 'kept'
            WHEN documents = 1 AND id IN (SELECT id FROM identical) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM winners
