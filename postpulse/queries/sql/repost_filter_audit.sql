SELECT k.keyword,
       count(*) FILTER (flagged AND retweeted_id IS NOT NULL) AS reposts_dropped,
       count(*) FILTER (NOT flagged AND retweeted_id IS NOT NULL) AS reposts_kept,
       count(*) FILTER (flagged AND retweeted_id IS NULL) AS originals_dropped,
       count(*) FILTER (NOT flagged AND retweeted_id IS NULL) AS originals_kept
FROM keywords k LEFT JOIN post_mentions USING (keyword) GROUP BY 1
