WITH firsts AS (
    SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival) = 1
),
at_first AS (SELECT keyword, id FROM firsts JOIN keywords ON contains(lower(full_text), keyword) WHERE wanted),
at_last AS (SELECT keyword, id FROM post_mentions WHERE wanted)
SELECT keyword, count(first_id) AS first_total, count(last_id) AS last_total,
       count(first_id) FILTER (last_id IS NULL) AS lost, count(last_id) FILTER (first_id IS NULL) AS gained
FROM keywords LEFT JOIN (
    SELECT keyword, f.id AS first_id, l.id AS last_id FROM at_first f FULL JOIN at_last l USING (keyword, id)
) USING (keyword)
GROUP BY 1
