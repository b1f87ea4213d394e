SELECT keyword, lang, count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share,
       lang IS NOT DISTINCT FROM 'in' AS kept
FROM post_mentions WHERE NOT flagged GROUP BY 1, 2
