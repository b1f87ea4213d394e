WITH RECURSIVE links AS (
    SELECT DISTINCT a, b FROM (SELECT lower(user_name) AS a, lower(unnest(user_mentions)) AS b FROM posts)
    WHERE a <> '' AND b <> '' AND a <> b
),
mutual AS (SELECT a, b FROM links INTERSECT SELECT b, a FROM links),
members(account, circle) USING KEY (account) AS (
    SELECT a, a FROM mutual GROUP BY a
    UNION ALL
    SELECT b, min(changed.circle)
    FROM members AS changed JOIN mutual ON a = changed.account
    JOIN recurring.members AS known ON known.account = b
    WHERE changed.circle < known.circle GROUP BY b
)
SELECT account, (SELECT count(*) FROM mutual WHERE a = account) AS partners, circle,
       count(*) OVER (PARTITION BY circle) AS circle_size
FROM members
