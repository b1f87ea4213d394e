SELECT keyword, count(*) FILTER (in_raw) AS raw_total, count(*) FILTER (in_clean) AS clean_total,
       count(*) FILTER (in_raw AND NOT in_clean) AS lost,
       count(*) FILTER (in_clean AND NOT in_raw) AS gained
FROM (
    SELECT keyword, contains(lower(full_text), keyword) AS in_raw,
           contains(lower(tweet), keyword) AS in_clean
    FROM keywords LEFT JOIN posts ON wanted
)
GROUP BY 1
