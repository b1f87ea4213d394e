WITH watched AS (
    SELECT DISTINCT keyword, trim(lower(term), ' ') AS term FROM watch_terms
    WHERE keyword IS NOT NULL AND trim(term, ' ') <> ''
),
hits AS (
    SELECT keyword, term, n
    FROM watched LEFT JOIN (SELECT row_number() OVER () AS n, lower(tweet) AS text FROM facts)
    ON contains(text, term)
)
SELECT keyword, term, total, keyword_total
FROM (SELECT keyword, term, count(n) AS total FROM hits GROUP BY 1, 2)
JOIN (SELECT keyword, count(DISTINCT n) AS keyword_total FROM hits GROUP BY 1) USING (keyword)
