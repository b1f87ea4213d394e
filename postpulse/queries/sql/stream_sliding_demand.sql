SELECT time_bucket(INTERVAL 15 MINUTE, instant) - to_minutes(back) AS window_start, keyword,
       count(DISTINCT id) AS posts
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM fetches)
JOIN keywords ON contains(lower(full_text), keyword)
WHERE curated AND fetched_at <= instant + INTERVAL 2 HOUR GROUP BY 1, 2
