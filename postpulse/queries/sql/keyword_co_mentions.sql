WITH flagged AS (
    SELECT user_name, coalesce(contains(lower(tweet), 'saham'), false) AS a,
           coalesce(contains(lower(tweet), 'reksadana'), false) AS b,
           coalesce(contains(lower(tweet), 'sukuk'), false) AS c
    FROM facts
),
persons AS (
    SELECT bool_or(a) AS a, bool_or(b) AS b, bool_or(c) AS c
    FROM flagged WHERE user_name IS NOT NULL GROUP BY user_name
),
combinations AS (SELECT n & 1 > 0 AS saham, n & 2 > 0 AS reksadana, n & 4 > 0 AS sukuk FROM range(8) t(n))
SELECT *, (SELECT count(*) FROM flagged WHERE a = saham AND b = reksadana AND c = sukuk) AS posts,
       (SELECT count(*) FROM persons WHERE a = saham AND b = reksadana AND c = sukuk) AS people
FROM combinations
