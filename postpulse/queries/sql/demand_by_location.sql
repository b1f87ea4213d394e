SELECT keyword, nullif(lower(trim(location, ' ')), '') AS location, count(*) AS posts,
       count(DISTINCT author) AS people, count(*) FILTER (lang = 'in') AS kept
FROM post_mentions WHERE NOT flagged GROUP BY 1, 2
