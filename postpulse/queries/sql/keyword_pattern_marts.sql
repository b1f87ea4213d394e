WITH patterns(keyword, pattern) AS (
    VALUES ('saham', '\bsaham(nya)?\b'), ('reksadana', 'reksa\s?dana'),
           ('sukuk', 'sukuk|\bsuku$|\bzs[0-9]{3}\b')
),
matched AS (SELECT * FROM facts JOIN patterns ON regexp_matches(lower(tweet), pattern)),
dated AS (SELECT * FROM matched WHERE date <> DATE '2022-12-28')
SELECT 'overall' AS mart, keyword, NULL::DATE AS date, NULL::BIGINT AS hour, count(tweet) AS total
FROM patterns LEFT JOIN matched USING (keyword) GROUP BY keyword
UNION ALL
SELECT 'daily', keyword, date, NULL, count(*) FROM dated GROUP BY keyword, date
UNION ALL
SELECT 'hourly', keyword, NULL, hour(local_time), count(*) FROM dated GROUP BY keyword, hour(local_time)
