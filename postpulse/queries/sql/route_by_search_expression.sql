WITH judged AS (
    SELECT *, lower(full_text) AS t, regexp_matches(t, 'sukuk|reksadana|saham') AS watched,
           [CASE WHEN watched THEN 'watched' END,
            CASE WHEN regexp_matches(t, 'reksa ?dana') THEN 'funds' END,
            CASE WHEN regexp_matches(t, 'beli|borong') AND contains(t, 'saham')
                      AND NOT contains(t, 'rt @') THEN 'buying' END,
            CASE WHEN (contains(t, 'sukuk') AND contains(t, 'kupon'))
                      OR (contains(t, 'saham') AND contains(t, 'dividen')
                          AND NOT regexp_matches(t, 'promo|gratis')) THEN 'income' END,
            CASE WHEN NOT watched THEN 'other' END] AS searches
    FROM raw_posts
)
SELECT * FROM (SELECT unnest(searches) AS search, arrival, feed, id, full_text FROM judged)
WHERE search IS NOT NULL
