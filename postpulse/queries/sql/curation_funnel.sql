SELECT local_date, sum(writes)::BIGINT AS writes, count(*) AS records,
       count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND full_text IS NULL) AS no_text,
       count(*) FILTER (flagged) AS reposts,
       count(*) FILTER (NOT flagged AND NOT wanted) AS other_language,
       count(*) FILTER (wanted AND NOT curated) AS bad_time,
       count(*) FILTER (curated) AS curated
FROM records GROUP BY 1
