WITH kept AS (
    SELECT id, instant AS created_at, user_name, tweet, lang AS language
    FROM lake_writes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1 AND curated
)
SELECT id, created_at, user_name, tweet, language FROM facts ANTI JOIN kept USING (id)
UNION ALL
SELECT * FROM kept
