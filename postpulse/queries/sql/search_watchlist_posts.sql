WITH tokens AS (SELECT doc_id, id, unnest(regexp_extract_all(lower(tweet), '[a-z0-9]+')) AS word FROM indexed),
postings AS (
    SELECT doc_id, id, word, count(*) AS f, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY word) AS n
    FROM tokens GROUP BY 1, 2, 3
),
corpus AS (SELECT count(DISTINCT doc_id) AS total, count(*) / count(DISTINCT doc_id) AS mean FROM tokens),
searches AS (
    SELECT DISTINCT term_id, unnest(regexp_extract_all(lower(term), '[a-z0-9]+')) AS word FROM watch_terms
),
scores AS (
    SELECT term_id, doc_id, id,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * length / mean))) AS score
    FROM searches JOIN postings USING (word) JOIN corpus ON true GROUP BY 1, 2, 3
)
SELECT term_id,
       row_number() OVER (PARTITION BY term_id ORDER BY round(score, 6) DESC, doc_id)::INT AS position,
       doc_id, id, score
FROM scores QUALIFY position <= 10
