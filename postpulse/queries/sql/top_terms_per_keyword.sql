WITH uses AS (
    SELECT lower(tweet) AS text, unnest(list_distinct(regexp_extract_all(lower(tweet), '[a-z0-9]+'))) AS word
    FROM facts
),
counted AS (
    SELECT keyword, word, count(*) FILTER (contains(text, keyword)) AS posts, count(*) AS all_posts
    FROM uses JOIN keywords ON length(word) >= 3 AND NOT regexp_matches(word, 'saham|reksadana|sukuk')
    GROUP BY 1, 2
),
sizes AS (
    SELECT keyword, count(tweet) AS used, count(*) FILTER (contains(lower(tweet), keyword)) AS mentioning
    FROM facts JOIN keywords ON true GROUP BY 1
),
weighed AS (SELECT *, posts * used - all_posts * mentioning AS scaled FROM counted JOIN sizes USING (keyword))
SELECT keyword, word, row_number() OVER (PARTITION BY keyword ORDER BY scaled DESC, word)::INT AS position,
       posts, all_posts, scaled / used AS excess
FROM weighed WHERE scaled > 0 QUALIFY position <= 20
