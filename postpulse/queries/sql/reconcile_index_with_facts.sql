WITH f AS (SELECT id, created_at, user_name, tweet, language FROM facts WHERE id IS NOT NULL),
x AS (SELECT id, created_at, user_name, tweet, language FROM indexed WHERE id IS NOT NULL),
one_sided AS ((FROM f EXCEPT FROM x) UNION ALL (FROM x EXCEPT FROM f)),
differing AS (SELECT DISTINCT id FROM ((FROM f EXCEPT ALL FROM x) UNION ALL (FROM x EXCEPT ALL FROM f))),
counted AS (
    SELECT id, (SELECT count(*) FROM f WHERE f.id = d.id) AS fact_rows,
           (SELECT count(*) FROM x WHERE x.id = d.id) AS index_rows
    FROM differing d
)
SELECT *, CASE WHEN index_rows = 0 THEN 'not_indexed'
               WHEN fact_rows = 0 THEN 'not_in_facts'
               WHEN id IN (SELECT id FROM one_sided) THEN 'content_differs'
               ELSE 'copies_differ' END AS problem
FROM counted
